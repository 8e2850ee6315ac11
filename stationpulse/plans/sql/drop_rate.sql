SELECT station_id,
       max(s_no) - min(s_no) + 1 AS total_attempts,
       count(*) AS received,
       max(s_no) - min(s_no) + 1 - count(*) AS dropped,
       (max(s_no) - min(s_no) + 1 - count(*)) * 100.0 / (max(s_no) - min(s_no) + 1) AS drop_rate_pct
FROM archived_readings
GROUP BY station_id
