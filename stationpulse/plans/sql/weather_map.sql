WITH rows_once AS (
    SELECT DISTINCT * FROM archived_readings WHERE status_timestamp <> 0
), in_celsius AS (
    SELECT r.station_id,
           CAST(floor(latitude) AS INTEGER) AS lat_cell,
           CASE WHEN longitude = 180 THEN -180 ELSE CAST(floor(longitude) AS INTEGER) END AS lon_cell,
           DATE '1970-01-01' + CAST(floor(status_timestamp / 86400.0) AS INTEGER) AS date,
           CASE kind WHEN 'simulated' THEN (temperature - 32) * 5 / 9.0 ELSE temperature END AS celsius,
           r.humidity,
           wind_speed
    FROM rows_once r JOIN stations s ON r.station_id = s.station_id
    WHERE kind IN ('simulated', 'external') AND latitude IS NOT NULL AND longitude IS NOT NULL
), station_days AS (
    SELECT lat_cell, lon_cell, date, station_id,
           avg(celsius) AS celsius, avg(humidity) AS humidity, max(wind_speed) AS wind_speed
    FROM in_celsius
    GROUP BY ALL
)
SELECT lat_cell, lon_cell, date,
       count(*) AS stations,
       avg(celsius) AS temperature_c,
       avg(humidity) AS humidity,
       max(wind_speed) AS max_wind_speed
FROM station_days
GROUP BY ALL
