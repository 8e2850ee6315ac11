SELECT station_id,
       DATE '1970-01-01' + CAST(floor(status_timestamp / 86400.0) AS INTEGER) AS date,
       count(*) AS readings,
       min(temperature) AS min_temperature,
       max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature,
       min(humidity) AS min_humidity,
       max(humidity) AS max_humidity,
       avg(humidity) AS avg_humidity,
       max(wind_speed) AS max_wind_speed
FROM archived_readings
GROUP BY ALL
