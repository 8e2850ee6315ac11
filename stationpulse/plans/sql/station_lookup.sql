WITH entries AS (
    SELECT key, value, "offset" FROM store_snapshot
    UNION ALL
    SELECT key, value, "offset" FROM changelog
)
SELECT key, arg_max(value, "offset") AS value, max("offset") AS "offset"
FROM entries
WHERE key IN ('1', '99', 'station_1', 'no-such-station')
GROUP BY key
