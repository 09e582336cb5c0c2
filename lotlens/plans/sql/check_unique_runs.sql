-- Run keys (lot, date, shift, line) held by two or more distinct runs.
SELECT 'production_records' AS table_name, 'unique_run' AS rule,
       CAST(lot_id AS VARCHAR) || '|' || strftime(production_date, '%Y-%m-%d') || '|' || shift || '|' || production_line AS row_key,
       CAST(COUNT(DISTINCT production_id) AS VARCHAR) AS value
FROM production_records
WHERE lot_id IS NOT NULL AND production_date IS NOT NULL AND shift IS NOT NULL AND production_line IS NOT NULL
GROUP BY lot_id, production_date, shift, production_line
HAVING COUNT(DISTINCT production_id) > 1
