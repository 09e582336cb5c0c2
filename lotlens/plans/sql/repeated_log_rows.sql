-- Groups of export rows with identical content (all columns but the location).
WITH p AS (
  SELECT 'production' AS log, source_file, source_row,
         md5(concat_ws('|', coalesce('v' || lot_id, 'n'), coalesce('v' || date, 'n'), coalesce('v' || production_line, 'n'),
             coalesce('v' || shift, 'n'), coalesce('v' || part_number, 'n'), coalesce('v' || units_planned, 'n'),
             coalesce('v' || units_actual, 'n'), coalesce('v' || downtime_min, 'n'), coalesce('v' || line_issue, 'n'),
             coalesce('v' || primary_issue, 'n'), coalesce('v' || supervisor_notes, 'n'))) AS content
  FROM production_log
  UNION ALL
  SELECT 'shipping', source_file, source_row,
         md5(concat_ws('|', coalesce('v' || lot_id, 'n'), coalesce('v' || ship_date, 'n'), coalesce('v' || sales_order, 'n'),
             coalesce('v' || customer, 'n'), coalesce('v' || destination, 'n'), coalesce('v' || carrier, 'n'),
             coalesce('v' || bol_number, 'n'), coalesce('v' || tracking_pro, 'n'), coalesce('v' || qty_shipped, 'n'),
             coalesce('v' || shipment_status, 'n'), coalesce('v' || hold_reason, 'n'), coalesce('v' || shipping_notes, 'n')))
  FROM shipping_log
)
SELECT log, arg_min(source_file, (source_file, source_row)) AS first_file,
       arg_min(source_row, (source_file, source_row)) AS first_row, COUNT(*) AS copies,
       list_transform(list_sort(list((source_file, source_row))), lambda x: x[1] || '#' || CAST(x[2] AS VARCHAR)) AS locations
FROM p GROUP BY log, content HAVING COUNT(*) > 1
