-- Bills of lading used by two or more distinct shipments.
SELECT 'shipping_records' AS table_name, 'unique_bol' AS rule, bol_number AS row_key,
       CAST(COUNT(DISTINCT shipping_id) AS VARCHAR) AS value
FROM shipping_records WHERE bol_number IS NOT NULL
GROUP BY bol_number HAVING COUNT(DISTINCT shipping_id) > 1
