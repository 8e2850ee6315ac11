SELECT to_timestamp(CAST(floor(status_timestamp / 3600.0) AS BIGINT) * 3600) AS bucket_start,
       count(*) AS readings
FROM archived_readings
GROUP BY ALL
