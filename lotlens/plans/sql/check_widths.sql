-- Strings longer than their declared width in characters.
SELECT DISTINCT 'lots' AS table_name, 'width:lot_code' AS rule, CAST(lot_id AS VARCHAR) AS row_key, lot_code AS value FROM lots WHERE length(lot_code) > 50
UNION
SELECT DISTINCT 'production_records' AS table_name, 'width:part_number' AS rule, CAST(production_id AS VARCHAR) AS row_key, part_number AS value FROM production_records WHERE length(part_number) > 20
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'width:sales_order' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, sales_order AS value FROM shipping_records WHERE length(sales_order) > 20
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'width:bol_number' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, bol_number AS value FROM shipping_records WHERE length(bol_number) > 20
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'width:tracking_pro' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, tracking_pro AS value FROM shipping_records WHERE length(tracking_pro) > 50
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'width:hold_reason' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, hold_reason AS value FROM shipping_records WHERE length(hold_reason) > 100
