-- Exact meeting summary whose status is that of the latest shipment by date, ties to the highest id.
WITH p AS (SELECT lot_id, SUM(quantity_produced) AS produced,
                  string_agg(DISTINCT production_line, ', ' ORDER BY production_line) AS lines
           FROM (SELECT DISTINCT * FROM production_records) GROUP BY lot_id),
     i AS (SELECT lot_id, BOOL_OR(issue_flag) AS any_issue, COUNT(*) FILTER (WHERE issue_flag) AS issues
           FROM (SELECT DISTINCT * FROM inspection_records) GROUP BY lot_id),
     s AS (SELECT lot_id,
                  arg_max(shipment_status, (ship_date, shipping_id)) AS status
           FROM (SELECT DISTINCT * FROM shipping_records) GROUP BY lot_id)
SELECT l.lot_id, l.start_date, l.end_date, CAST(p.produced AS BIGINT) AS total_produced, p.lines AS lines_used,
       i.any_issue AS any_issues, COALESCE(i.issues, 0) AS issue_count, s.status AS latest_status,
       dc.overall_completeness
FROM lots l
JOIN data_completeness dc ON dc.lot_id = l.lot_id
LEFT JOIN p ON p.lot_id = l.lot_id
LEFT JOIN i ON i.lot_id = l.lot_id
LEFT JOIN s ON s.lot_id = l.lot_id
ORDER BY l.lot_id
