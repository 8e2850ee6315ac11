WITH rows_once AS (
    SELECT DISTINCT station_id, status_timestamp, s_no FROM archived_readings
), paired AS (
    SELECT station_id, status_timestamp, s_no,
           lag(s_no) OVER (PARTITION BY station_id ORDER BY status_timestamp, s_no) AS prev
    FROM rows_once
)
SELECT station_id, count(*) AS restarts, to_timestamp(min(status_timestamp)) AS first_restart_ts
FROM paired
WHERE s_no < prev
GROUP BY station_id
