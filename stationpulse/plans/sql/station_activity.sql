SELECT station_id,
       count(*) AS readings,
       count(DISTINCT s_no) AS distinct_s_no,
       to_timestamp(min(status_timestamp)) AS first_ts,
       to_timestamp(max(status_timestamp)) AS last_ts,
       count(DISTINCT floor(status_timestamp / 86400.0)) AS active_days
FROM archived_readings
GROUP BY station_id
