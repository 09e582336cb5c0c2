-- Negative quantities or downtime, and scores outside 0 to 100.
SELECT DISTINCT 'production_records' AS table_name, 'range:quantity_produced' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(quantity_produced AS VARCHAR) AS value FROM production_records WHERE quantity_produced < 0
UNION
SELECT DISTINCT 'production_records' AS table_name, 'range:units_planned' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(units_planned AS VARCHAR) AS value FROM production_records WHERE units_planned < 0
UNION
SELECT DISTINCT 'production_records' AS table_name, 'range:downtime_min' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(downtime_min AS VARCHAR) AS value FROM production_records WHERE downtime_min < 0
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'range:qty_shipped' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, CAST(qty_shipped AS VARCHAR) AS value FROM shipping_records WHERE qty_shipped < 0
UNION
SELECT DISTINCT 'data_completeness' AS table_name, 'range:overall_completeness' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(overall_completeness AS VARCHAR) AS value FROM data_completeness WHERE overall_completeness NOT BETWEEN 0 AND 100
