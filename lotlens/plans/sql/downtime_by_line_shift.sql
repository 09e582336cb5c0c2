-- Downtime per line and shift: total, average over reported runs, runs with any.
SELECT production_line, shift, COUNT(*) AS runs, COUNT(downtime_min) AS reported_runs,
       CAST(SUM(downtime_min) AS BIGINT) AS total_downtime_min,
       CAST(SUM(downtime_min) AS DOUBLE) / NULLIF(COUNT(downtime_min), 0) AS avg_downtime_min,
       COUNT(*) FILTER (WHERE downtime_min > 0) AS runs_with_downtime
FROM (SELECT DISTINCT * FROM production_records)
GROUP BY production_line, shift
