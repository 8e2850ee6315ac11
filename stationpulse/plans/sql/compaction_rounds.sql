SELECT max("offset") AS "offset", key, arg_max(value, "offset") AS value, arg_max(write_ts, "offset") AS write_ts
FROM changelog
GROUP BY key
