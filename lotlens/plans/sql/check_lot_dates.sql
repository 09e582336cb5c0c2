-- Closed lots ending before they start.
SELECT DISTINCT 'lots' AS table_name, 'lot_dates' AS rule, CAST(lot_id AS VARCHAR) AS row_key, strftime(end_date, '%Y-%m-%d') AS value FROM lots WHERE end_date < start_date
