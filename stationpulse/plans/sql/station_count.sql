SELECT count(*) AS keys
FROM (SELECT key FROM store_snapshot UNION SELECT key FROM changelog)
