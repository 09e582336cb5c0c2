-- Non-NULL labels outside their enumeration, compared case-sensitively.
SELECT DISTINCT 'production_records' AS table_name, 'domain:shift' AS rule, CAST(production_id AS VARCHAR) AS row_key, shift AS value FROM production_records WHERE shift IS NOT NULL AND shift NOT IN ('Day', 'Swing', 'Night')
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
SELECT DISTINCT 'shipping_records' AS table_name, 'domain:destination' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, destination AS value FROM shipping_records WHERE destination IS NOT NULL AND destination NOT IN ('IA', 'IL', 'IN', 'MI', 'OH', 'WI')
