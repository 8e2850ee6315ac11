WITH entries AS (
    SELECT key, value, "offset" FROM store_snapshot
    UNION ALL
    SELECT key, value, "offset" FROM changelog
)
SELECT key, arg_max(value, "offset") AS value
FROM entries
GROUP BY key
