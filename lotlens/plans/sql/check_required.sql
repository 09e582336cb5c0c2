-- Every NULL in a required column, one row per table, rule and record.
SELECT DISTINCT 'lots' AS table_name, 'required:lot_id' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM lots WHERE lot_id IS NULL
UNION
SELECT DISTINCT 'lots' AS table_name, 'required:lot_code' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM lots WHERE lot_code IS NULL
UNION
SELECT DISTINCT 'lots' AS table_name, 'required:start_date' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM lots WHERE start_date IS NULL
UNION
SELECT DISTINCT 'lots' AS table_name, 'required:created_at' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM lots WHERE created_at IS NULL
UNION
SELECT DISTINCT 'lots' AS table_name, 'required:updated_at' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM lots WHERE updated_at IS NULL
UNION
SELECT DISTINCT 'production_records' AS table_name, 'required:production_id' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM production_records WHERE production_id IS NULL
UNION
SELECT DISTINCT 'production_records' AS table_name, 'required:lot_id' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM production_records WHERE lot_id IS NULL
UNION
SELECT DISTINCT 'production_records' AS table_name, 'required:production_date' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM production_records WHERE production_date IS NULL
UNION
SELECT DISTINCT 'production_records' AS table_name, 'required:production_line' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM production_records WHERE production_line IS NULL
UNION
SELECT DISTINCT 'production_records' AS table_name, 'required:quantity_produced' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM production_records WHERE quantity_produced IS NULL
UNION
SELECT DISTINCT 'production_records' AS table_name, 'required:shift' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM production_records WHERE shift IS NULL
UNION
SELECT DISTINCT 'production_records' AS table_name, 'required:part_number' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM production_records WHERE part_number IS NULL
UNION
SELECT DISTINCT 'production_records' AS table_name, 'required:units_planned' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM production_records WHERE units_planned IS NULL
UNION
SELECT DISTINCT 'production_records' AS table_name, 'required:downtime_min' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM production_records WHERE downtime_min IS NULL
UNION
SELECT DISTINCT 'production_records' AS table_name, 'required:line_issue' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM production_records WHERE line_issue IS NULL
UNION
SELECT DISTINCT 'production_records' AS table_name, 'required:created_at' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM production_records WHERE created_at IS NULL
UNION
SELECT DISTINCT 'production_records' AS table_name, 'required:updated_at' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM production_records WHERE updated_at IS NULL
UNION
SELECT DISTINCT 'inspection_records' AS table_name, 'required:inspection_id' AS rule, CAST(inspection_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM inspection_records WHERE inspection_id IS NULL
UNION
SELECT DISTINCT 'inspection_records' AS table_name, 'required:lot_id' AS rule, CAST(inspection_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM inspection_records WHERE lot_id IS NULL
UNION
SELECT DISTINCT 'inspection_records' AS table_name, 'required:inspection_date' AS rule, CAST(inspection_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM inspection_records WHERE inspection_date IS NULL
UNION
SELECT DISTINCT 'inspection_records' AS table_name, 'required:inspection_result' AS rule, CAST(inspection_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM inspection_records WHERE inspection_result IS NULL
UNION
SELECT DISTINCT 'inspection_records' AS table_name, 'required:issue_flag' AS rule, CAST(inspection_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM inspection_records WHERE issue_flag IS NULL
UNION
SELECT DISTINCT 'inspection_records' AS table_name, 'required:created_at' AS rule, CAST(inspection_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM inspection_records WHERE created_at IS NULL
UNION
SELECT DISTINCT 'inspection_records' AS table_name, 'required:updated_at' AS rule, CAST(inspection_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM inspection_records WHERE updated_at IS NULL
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'required:shipping_id' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM shipping_records WHERE shipping_id IS NULL
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'required:lot_id' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM shipping_records WHERE lot_id IS NULL
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'required:ship_date' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM shipping_records WHERE ship_date IS NULL
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'required:shipment_status' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM shipping_records WHERE shipment_status IS NULL
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'required:destination' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM shipping_records WHERE destination IS NULL
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'required:customer' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM shipping_records WHERE customer IS NULL
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'required:qty_shipped' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM shipping_records WHERE qty_shipped IS NULL
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'required:created_at' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM shipping_records WHERE created_at IS NULL
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'required:updated_at' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM shipping_records WHERE updated_at IS NULL
UNION
SELECT DISTINCT 'data_completeness' AS table_name, 'required:lot_id' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM data_completeness WHERE lot_id IS NULL
UNION
SELECT DISTINCT 'data_completeness' AS table_name, 'required:has_production_data' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM data_completeness WHERE has_production_data IS NULL
UNION
SELECT DISTINCT 'data_completeness' AS table_name, 'required:has_inspection_data' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM data_completeness WHERE has_inspection_data IS NULL
UNION
SELECT DISTINCT 'data_completeness' AS table_name, 'required:has_shipping_data' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM data_completeness WHERE has_shipping_data IS NULL
UNION
SELECT DISTINCT 'data_completeness' AS table_name, 'required:overall_completeness' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM data_completeness WHERE overall_completeness IS NULL
UNION
SELECT DISTINCT 'data_completeness' AS table_name, 'required:last_evaluated_at' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM data_completeness WHERE last_evaluated_at IS NULL
