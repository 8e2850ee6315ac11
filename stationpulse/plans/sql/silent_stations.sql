WITH last_seen AS (
    SELECT station_id, max(status_timestamp) AS last_ts FROM archived_readings GROUP BY station_id
), as_of AS (
    SELECT max(status_timestamp) AS now FROM archived_readings
)
SELECT station_id, to_timestamp(last_ts) AS last_ts, now - last_ts AS silent_seconds
FROM last_seen, as_of
WHERE last_ts < now - 21600
