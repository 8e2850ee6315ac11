SELECT station_id, s_no, battery_status, status_timestamp, humidity, temperature, wind_speed,
       to_timestamp(status_timestamp) AS timestamp_dt
FROM archived_readings
