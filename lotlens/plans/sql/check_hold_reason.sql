-- Shipments on hold without a reason.
SELECT DISTINCT 'shipping_records' AS table_name, 'hold_reason' AS rule, CAST(shipping_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM shipping_records WHERE shipment_status = 'On Hold' AND hold_reason IS NULL
