-- Union of every schema rule's violations.
(SELECT DISTINCT 'lots' AS table_name, 'required:lot_id' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM lots WHERE lot_id IS NULL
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
SELECT DISTINCT 'data_completeness' AS table_name, 'required:last_evaluated_at' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM data_completeness WHERE last_evaluated_at IS NULL)
UNION ALL
(SELECT DISTINCT 'production_records' AS table_name, 'domain:shift' AS rule, CAST(production_id AS VARCHAR) AS row_key, shift AS value FROM production_records WHERE shift IS NOT NULL AND shift NOT IN ('Day', 'Swing', 'Night')
UNION
SELECT DISTINCT 'production_records' AS table_name, 'domain:production_line' AS rule, CAST(production_id AS VARCHAR) AS row_key, production_line AS value FROM production_records WHERE production_line IS NOT NULL AND production_line NOT IN ('Line 1', 'Line 2', 'Line 3', 'Line 4')
UNION
SELECT DISTINCT 'production_records' AS table_name, 'domain:primary_issue' AS rule, CAST(production_id AS VARCHAR) AS row_key, primary_issue AS value FROM production_records WHERE primary_issue IS NOT NULL AND primary_issue NOT IN ('Changeover delay', 'Material shortage', 'Operator training', 'Quality hold', 'Sensor fault', 'Tool wear')
UNION
SELECT DISTINCT 'inspection_records' AS table_name, 'domain:inspection_result' AS rule, CAST(inspection_id AS VARCHAR) AS row_key, inspection_result AS value FROM inspection_records WHERE inspection_result IS NOT NULL AND inspection_result NOT IN ('Pass', 'Fail', 'Conditional Pass')
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'domain:shipment_status' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, shipment_status AS value FROM shipping_records WHERE shipment_status IS NOT NULL AND shipment_status NOT IN ('Shipped', 'Partial', 'On Hold', 'Backordered')
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'domain:carrier' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, carrier AS value FROM shipping_records WHERE carrier IS NOT NULL AND carrier NOT IN ('UPS Freight', 'FedEx Freight', 'XPO', 'Old Dominion', 'Local Truck')
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'domain:customer' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, customer AS value FROM shipping_records WHERE customer IS NOT NULL AND customer NOT IN ('Acme Rail', 'Midwest Conveyors', 'NorthStar Ag', 'Prairie Pumps', 'Rivertown HVAC', coalesce((SELECT customer FROM shipping_records WHERE customer LIKE '% Internal' GROUP BY customer ORDER BY count(DISTINCT shipping_id) DESC, customer LIMIT 1), ''))
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'domain:destination' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, destination AS value FROM shipping_records WHERE destination IS NOT NULL AND destination NOT IN ('IA', 'IL', 'IN', 'MI', 'OH', 'WI'))
UNION ALL
(SELECT DISTINCT 'lots' AS table_name, 'width:lot_code' AS rule, CAST(lot_id AS VARCHAR) AS row_key, lot_code AS value FROM lots WHERE length(lot_code) > 50
UNION
SELECT DISTINCT 'production_records' AS table_name, 'width:part_number' AS rule, CAST(production_id AS VARCHAR) AS row_key, part_number AS value FROM production_records WHERE length(part_number) > 20
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'width:sales_order' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, sales_order AS value FROM shipping_records WHERE length(sales_order) > 20
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'width:bol_number' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, bol_number AS value FROM shipping_records WHERE length(bol_number) > 20
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'width:tracking_pro' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, tracking_pro AS value FROM shipping_records WHERE length(tracking_pro) > 50
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'width:hold_reason' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, hold_reason AS value FROM shipping_records WHERE length(hold_reason) > 100)
UNION ALL
(SELECT DISTINCT 'production_records' AS table_name, 'range:quantity_produced' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(quantity_produced AS VARCHAR) AS value FROM production_records WHERE quantity_produced < 0
UNION
SELECT DISTINCT 'production_records' AS table_name, 'range:units_planned' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(units_planned AS VARCHAR) AS value FROM production_records WHERE units_planned < 0
UNION
SELECT DISTINCT 'production_records' AS table_name, 'range:downtime_min' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(downtime_min AS VARCHAR) AS value FROM production_records WHERE downtime_min < 0
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'range:qty_shipped' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, CAST(qty_shipped AS VARCHAR) AS value FROM shipping_records WHERE qty_shipped < 0
UNION
SELECT DISTINCT 'data_completeness' AS table_name, 'range:overall_completeness' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(overall_completeness AS VARCHAR) AS value FROM data_completeness WHERE overall_completeness NOT BETWEEN 0 AND 100)
UNION ALL
(SELECT DISTINCT 'lots' AS table_name, 'lot_dates' AS rule, CAST(lot_id AS VARCHAR) AS row_key, strftime(end_date, '%Y-%m-%d') AS value FROM lots WHERE end_date < start_date)
UNION ALL
(SELECT DISTINCT 'production_records' AS table_name, 'issue_consistency' AS rule, CAST(production_id AS VARCHAR) AS row_key, primary_issue AS value FROM production_records WHERE primary_issue IS NOT NULL AND line_issue = FALSE)
UNION ALL
(SELECT DISTINCT 'shipping_records' AS table_name, 'hold_reason' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM shipping_records WHERE shipment_status = 'On Hold' AND hold_reason IS NULL)
UNION ALL
(SELECT 'lots' AS table_name, 'unique:lot_id' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS value FROM lots WHERE lot_id IS NOT NULL GROUP BY lot_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'lots' AS table_name, 'unique:lot_code' AS rule, CAST(lot_code AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS value FROM lots WHERE lot_code IS NOT NULL GROUP BY lot_code HAVING COUNT(*) > 1
UNION ALL
SELECT 'production_records' AS table_name, 'unique:production_id' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS value FROM production_records WHERE production_id IS NOT NULL GROUP BY production_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'inspection_records' AS table_name, 'unique:inspection_id' AS rule, CAST(inspection_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS value FROM inspection_records WHERE inspection_id IS NOT NULL GROUP BY inspection_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'shipping_records' AS table_name, 'unique:shipping_id' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS value FROM shipping_records WHERE shipping_id IS NOT NULL GROUP BY shipping_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'data_completeness' AS table_name, 'unique:lot_id' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(COUNT(*) AS VARCHAR) AS value FROM data_completeness WHERE lot_id IS NOT NULL GROUP BY lot_id HAVING COUNT(*) > 1)
UNION ALL
(SELECT 'production_records' AS table_name, 'unique_run' AS rule,
       CAST(lot_id AS VARCHAR) || '|' || strftime(production_date, '%Y-%m-%d') || '|' || shift || '|' || production_line AS row_key,
       CAST(COUNT(DISTINCT production_id) AS VARCHAR) AS value
FROM production_records
WHERE lot_id IS NOT NULL AND production_date IS NOT NULL AND shift IS NOT NULL AND production_line IS NOT NULL
GROUP BY lot_id, production_date, shift, production_line
HAVING COUNT(DISTINCT production_id) > 1)
UNION ALL
(SELECT 'shipping_records' AS table_name, 'unique_bol' AS rule, bol_number AS row_key,
       CAST(COUNT(DISTINCT shipping_id) AS VARCHAR) AS value
FROM shipping_records WHERE bol_number IS NOT NULL
GROUP BY bol_number HAVING COUNT(DISTINCT shipping_id) > 1)
UNION ALL
(SELECT DISTINCT 'production_records' AS table_name, 'foreign_key:lot_id' AS rule, CAST(production_id AS VARCHAR) AS row_key, CAST(lot_id AS VARCHAR) AS value FROM production_records c WHERE lot_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lots l WHERE l.lot_id = c.lot_id)
UNION
SELECT DISTINCT 'inspection_records' AS table_name, 'foreign_key:lot_id' AS rule, CAST(inspection_id AS VARCHAR) AS row_key, CAST(lot_id AS VARCHAR) AS value FROM inspection_records c WHERE lot_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lots l WHERE l.lot_id = c.lot_id)
UNION
SELECT DISTINCT 'shipping_records' AS table_name, 'foreign_key:lot_id' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, CAST(lot_id AS VARCHAR) AS value FROM shipping_records c WHERE lot_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lots l WHERE l.lot_id = c.lot_id)
UNION
SELECT DISTINCT 'data_completeness' AS table_name, 'foreign_key:lot_id' AS rule, CAST(lot_id AS VARCHAR) AS row_key, CAST(lot_id AS VARCHAR) AS value FROM data_completeness c WHERE lot_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lots l WHERE l.lot_id = c.lot_id))
