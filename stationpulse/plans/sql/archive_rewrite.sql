SELECT station_id, s_no, battery_status, status_timestamp, humidity, temperature, wind_speed,
       DATE '1970-01-01' + CAST(floor(status_timestamp / 86400.0) AS INTEGER) AS date
FROM archived_readings
