WITH counts AS (
    SELECT battery_status AS label, count(*) AS readings,
           row_number() OVER (ORDER BY count(*) DESC, battery_status) AS r
    FROM archived_readings
    GROUP BY battery_status
), panel AS (
    SELECT CAST(r AS INTEGER) AS rank, label, false AS is_other, readings FROM counts WHERE r <= 5
    UNION ALL
    SELECT 6, 'Other', true, sum(readings) FROM counts WHERE r > 5 HAVING count(*) > 0
)
SELECT rank, label, is_other, readings, readings * 100.0 / sum(readings) OVER () AS pct FROM panel
