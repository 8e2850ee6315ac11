SELECT key, arg_max(value, "offset") AS value, max("offset") AS "offset"
FROM changelog
GROUP BY key
