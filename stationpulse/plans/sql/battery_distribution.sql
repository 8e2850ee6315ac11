SELECT battery_status,
       count(*) AS readings,
       count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM archived_readings
GROUP BY battery_status
