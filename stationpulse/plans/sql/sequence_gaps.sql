WITH seqs AS (
    SELECT DISTINCT station_id, s_no FROM archived_readings
), paired AS (
    SELECT station_id, s_no, lag(s_no) OVER (PARTITION BY station_id ORDER BY s_no) AS prev
    FROM seqs
)
SELECT station_id, prev + 1 AS gap_start, s_no - 1 AS gap_end, s_no - prev - 1 AS missing
FROM paired
WHERE s_no - prev > 1
