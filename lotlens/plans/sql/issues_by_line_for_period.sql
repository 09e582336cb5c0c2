-- Per-line issue report over runs dated from 2025-01-01 to 2025-03-31 inclusive.
SELECT production_line,
       COUNT(*) AS total_runs,
       COUNT(*) FILTER (WHERE line_issue) AS issue_runs,
       CAST(CAST(((COUNT(*) FILTER (WHERE line_issue)) * 2000 + COUNT(*)) // (COUNT(*) * 2) AS DECIMAL(25,0)) * 0.1 AS DECIMAL(26,1)) AS issue_rate_pct,
       COUNT(*) FILTER (WHERE primary_issue = 'Tool wear') AS tool_wear_count,
       COUNT(*) FILTER (WHERE primary_issue = 'Sensor fault') AS sensor_fault_count,
       COUNT(*) FILTER (WHERE primary_issue = 'Material shortage') AS material_shortage_count,
       COUNT(*) FILTER (WHERE primary_issue = 'Changeover delay') AS changeover_delay_count,
       COUNT(*) FILTER (WHERE primary_issue = 'Quality hold') AS quality_hold_count,
       COUNT(*) FILTER (WHERE primary_issue = 'Operator training') AS operator_training_count
FROM (SELECT DISTINCT * FROM production_records WHERE production_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31')
GROUP BY production_line
ORDER BY issue_runs DESC, production_line
