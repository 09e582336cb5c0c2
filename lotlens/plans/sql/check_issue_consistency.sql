-- Runs naming a cause without the line-issue flag.
SELECT DISTINCT 'production_records' AS table_name, 'issue_consistency' AS rule, CAST(production_id AS VARCHAR) AS row_key, primary_issue AS value FROM production_records WHERE primary_issue IS NOT NULL AND line_issue = FALSE
