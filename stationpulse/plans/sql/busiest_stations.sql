WITH per_key AS (
    SELECT key, count(*) AS records
    FROM (SELECT DISTINCT key, partition, "offset" FROM messages WHERE key IS NOT NULL)
    GROUP BY key
)
SELECT CAST(row_number() OVER (ORDER BY records DESC, key) AS INTEGER) AS rank, key, records
FROM per_key
ORDER BY records DESC, key
LIMIT 10
