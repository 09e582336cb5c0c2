-- Child records whose lot id is not in the registry.
SELECT DISTINCT 'production_records' AS table_name, 'foreign_key:lot_id' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(lot_id AS VARCHAR) AS value FROM production_records c WHERE lot_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lots l WHERE l.lot_id = c.lot_id)
UNION
SELECT DISTINCT 'inspection_records' AS table_name, 'foreign_key:lot_id' AS rule, CAST(inspection_id AS VARCHAR) AS row_key, CAST(lot_id AS VARCHAR) AS value FROM inspection_records c WHERE lot_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lots l WHERE l.lot_id = c.lot_id)
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'foreign_key:lot_id' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, CAST(lot_id AS VARCHAR) AS value FROM shipping_records c WHERE lot_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lots l WHERE l.lot_id = c.lot_id)
UNION
SELECT DISTINCT 'data_completeness' AS table_name, 'foreign_key:lot_id' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(lot_id AS VARCHAR) AS value FROM data_completeness c WHERE lot_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lots l WHERE l.lot_id = c.lot_id)
