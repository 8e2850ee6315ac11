WITH per_station AS (
    SELECT station_id,
           max(s_no) - min(s_no) + 1 AS total_attempts,
           count(*) AS received,
           max(s_no) - min(s_no) + 1 - count(*) AS dropped,
           row_number() OVER (ORDER BY station_id) AS r
    FROM archived_readings
    GROUP BY station_id
)
SELECT CAST(r AS INTEGER) AS rank, CAST(station_id AS VARCHAR) AS label, total_attempts, received, dropped,
       dropped * 100.0 / total_attempts AS drop_rate_pct
FROM per_station WHERE r <= 10
UNION ALL
SELECT 11, 'Other', sum(total_attempts), sum(received), sum(dropped), sum(dropped) * 100.0 / sum(total_attempts)
FROM per_station WHERE r > 10 HAVING count(*) > 0
