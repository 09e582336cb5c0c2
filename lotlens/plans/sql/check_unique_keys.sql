-- Key values and lot codes held by more than one row.
SELECT 'lots' AS table_name, 'unique:lot_id' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS value FROM lots WHERE lot_id IS NOT NULL GROUP BY lot_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'lots' AS table_name, 'unique:lot_code' AS rule, CAST(lot_code AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS value FROM lots WHERE lot_code IS NOT NULL GROUP BY lot_code HAVING COUNT(*) > 1
UNION ALL
SELECT 'production_records' AS table_name, 'unique:production_id' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS value FROM production_records WHERE production_id IS NOT NULL GROUP BY production_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'inspection_records' AS table_name, 'unique:inspection_id' AS rule, CAST(inspection_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS value FROM inspection_records WHERE inspection_id IS NOT NULL GROUP BY inspection_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'shipping_records' AS table_name, 'unique:shipping_id' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS value FROM shipping_records WHERE shipping_id IS NOT NULL GROUP BY shipping_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'data_completeness' AS table_name, 'unique:lot_id' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS value FROM data_completeness WHERE lot_id IS NOT NULL GROUP BY lot_id HAVING COUNT(*) > 1
