-- Lot summary with true per-lot sums: each function aggregated on its own distinct records.
WITH p AS (
       SELECT lot_id, COUNT(*) AS n, SUM(quantity_produced) AS produced, SUM(units_planned) AS planned,
              SUM(downtime_min) AS downtime, BOOL_OR(line_issue) AS any_issue,
              COUNT(*) FILTER (WHERE line_issue) AS issues
       FROM (SELECT DISTINCT * FROM production_records) GROUP BY lot_id),
     i AS (
       SELECT lot_id, COUNT(*) AS n, BOOL_OR(issue_flag) AS any_issue, COUNT(*) FILTER (WHERE issue_flag) AS issues
       FROM (SELECT DISTINCT * FROM inspection_records) GROUP BY lot_id),
     s AS (
       SELECT lot_id, COUNT(*) AS n, SUM(qty_shipped) AS shipped,
              list_sort(list_distinct(array_agg(shipment_status))) AS statuses,
              BOOL_OR(shipment_status IN ('On Hold', 'Backordered')) AS blocked
       FROM (SELECT DISTINCT * FROM shipping_records) GROUP BY lot_id)
SELECT l.lot_id, l.lot_code, l.start_date, l.end_date,
       dc.has_production_data, COALESCE(p.n, 0) AS production_run_count,
       CAST(p.produced AS BIGINT) AS total_units_produced,
       CAST(p.planned AS BIGINT) AS total_units_planned,
       CASE WHEN p.planned <> 0 THEN CAST(CAST(sign(p.produced) * sign(p.planned) * ((abs(p.produced) * 2000 + abs(p.planned)) // (abs(p.planned) * 2)) AS DECIMAL(25,0)) * 0.1 AS DECIMAL(26,1)) END AS attainment_pct,
       CAST(p.downtime AS BIGINT) AS total_downtime_min,
       p.any_issue AS any_line_issue, COALESCE(p.issues, 0) AS production_issue_count,
       dc.has_inspection_data, COALESCE(i.n, 0) AS inspection_count,
       i.any_issue AS any_inspection_issue, COALESCE(i.issues, 0) AS inspection_issue_count,
       dc.has_shipping_data, COALESCE(s.n, 0) AS shipment_count,
       CAST(s.shipped AS BIGINT) AS total_qty_shipped, s.statuses AS shipment_statuses,
       s.blocked AS any_shipment_blocked,
       dc.overall_completeness, dc.last_evaluated_at AS completeness_last_updated
FROM lots l
LEFT JOIN p ON p.lot_id = l.lot_id
LEFT JOIN i ON i.lot_id = l.lot_id
LEFT JOIN s ON s.lot_id = l.lot_id
LEFT JOIN data_completeness dc ON dc.lot_id = l.lot_id
