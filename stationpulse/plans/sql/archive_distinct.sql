SELECT station_id, s_no, battery_status, status_timestamp, humidity, temperature, wind_speed,
       count(*) AS copies
FROM archived_readings
GROUP BY ALL
