SELECT station_id, s_no, battery_status, status_timestamp, humidity, temperature, wind_speed
FROM archived_readings
WHERE station_id IN (1, 99)
  AND status_timestamp >= 1767571200
  AND status_timestamp < 1767571200 + 7 * 86400
