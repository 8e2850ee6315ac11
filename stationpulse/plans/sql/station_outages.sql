WITH times AS (
    SELECT DISTINCT station_id, status_timestamp FROM archived_readings WHERE status_timestamp <> 0
), paired AS (
    SELECT station_id, status_timestamp AS t2,
           lag(status_timestamp) OVER (PARTITION BY station_id ORDER BY status_timestamp) AS t1
    FROM times
)
SELECT station_id, to_timestamp(t1) AS outage_start, to_timestamp(t2) AS outage_end, t2 - t1 AS gap_seconds
FROM paired
WHERE t2 - t1 > 3600
