WITH rows_once AS (
    SELECT DISTINCT * FROM archived_readings WHERE status_timestamp <> 0
), counted AS (
    SELECT *,
           sum(CASE WHEN humidity > 70 THEN 0 ELSE 1 END) OVER (
               PARTITION BY station_id ORDER BY status_timestamp, s_no, humidity
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lows_before
    FROM rows_once
)
SELECT station_id,
       to_timestamp(min(status_timestamp)) AS episode_start,
       to_timestamp(max(status_timestamp)) AS episode_end,
       count(*) AS readings,
       max(humidity) AS max_humidity
FROM counted
WHERE humidity > 70
GROUP BY station_id, lows_before
