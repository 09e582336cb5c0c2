-- Records created more than 20 days after their business date, per function and month.
WITH r AS (
  SELECT 'production' AS function, production_date AS d, created_at FROM (SELECT DISTINCT * FROM production_records)
  UNION ALL SELECT 'inspection', inspection_date, created_at FROM (SELECT DISTINCT * FROM inspection_records)
  UNION ALL SELECT 'shipping', ship_date, created_at FROM (SELECT DISTINCT * FROM shipping_records)
), x AS (
  SELECT function, CAST(date_trunc('month', d) AS DATE) AS month,
         CAST(CAST(timezone('UTC', created_at) AS DATE) - d AS INTEGER) AS days_late
  FROM r WHERE d IS NOT NULL
)
SELECT function, month, COUNT(*) AS records, COUNT(*) FILTER (WHERE days_late > 20) AS late_records,
       MAX(days_late) FILTER (WHERE days_late > 20) AS max_days_late,
       CAST(CAST(((COUNT(*) FILTER (WHERE days_late > 20)) * 2000 + COUNT(*)) // (COUNT(*) * 2) AS DECIMAL(25,0)) * 0.1 AS DECIMAL(26,1)) AS late_pct
FROM x GROUP BY function, month
