-- Meeting summary with joined totals: join all records of a lot, then
-- aggregate; status is the highest in the order Shipped < Partial < On Hold < Backordered.
WITH j AS (
  SELECT l.lot_id, l.start_date, l.end_date, dc.overall_completeness,
         p.quantity_produced, p.production_line, i.issue_flag, s.shipment_status
  FROM lots l
  LEFT JOIN (SELECT DISTINCT * FROM production_records) p ON p.lot_id = l.lot_id
  LEFT JOIN (SELECT DISTINCT * FROM inspection_records) i ON i.lot_id = l.lot_id
  LEFT JOIN (SELECT DISTINCT * FROM shipping_records) s ON s.lot_id = l.lot_id
  JOIN data_completeness dc ON dc.lot_id = l.lot_id
)
SELECT lot_id, start_date, end_date,
       CAST(SUM(quantity_produced) AS BIGINT) AS total_produced,
       string_agg(DISTINCT production_line, ', ' ORDER BY production_line) AS lines_used,
       BOOL_OR(issue_flag) AS any_issues,
       COUNT(*) FILTER (WHERE issue_flag) AS issue_count,
       ['Shipped', 'Partial', 'On Hold', 'Backordered'][MAX(list_position(['Shipped', 'Partial', 'On Hold', 'Backordered'], shipment_status))] AS latest_status,
       overall_completeness
FROM j
GROUP BY lot_id, start_date, end_date, overall_completeness
ORDER BY lot_id
