SELECT station_id,
       DATE '1970-01-01' + CAST(floor(status_timestamp / 86400.0) AS INTEGER) AS date,
       count(*) AS readings
FROM archived_readings
GROUP BY ALL
