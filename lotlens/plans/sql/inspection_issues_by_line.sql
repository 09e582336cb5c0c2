-- Inspections charged to lines over every run x inspection pair sharing a lot id.
SELECT p.production_line,
       COUNT(*) AS total_inspections,
       SUM(CASE WHEN i.issue_flag THEN 1 ELSE 0 END) AS total_issues,
       CAST(CAST((SUM(CASE WHEN i.issue_flag THEN 1 ELSE 0 END) * 2000 + COUNT(*)) // (COUNT(*) * 2) AS DECIMAL(25,0)) * 0.1 AS DECIMAL(26,1)) AS issue_rate_pct
FROM (SELECT DISTINCT * FROM production_records) p
JOIN (SELECT DISTINCT * FROM inspection_records) i ON i.lot_id = p.lot_id
GROUP BY p.production_line
ORDER BY total_issues DESC, p.production_line
