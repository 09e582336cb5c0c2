-- Lot summary with joined totals: join every run, inspection and shipment
-- of a lot, then aggregate, so sums are multiplied by the other functions' row counts.
WITH p AS (SELECT DISTINCT * FROM production_records),
     i AS (SELECT DISTINCT * FROM inspection_records),
     s AS (SELECT DISTINCT * FROM shipping_records),
     j AS (
       SELECT l.lot_id, l.lot_code, l.start_date, l.end_date,
              p.production_id, p.quantity_produced, p.units_planned, p.downtime_min, p.line_issue,
              i.inspection_id, i.issue_flag,
              s.shipping_id, s.qty_shipped, s.shipment_status
       FROM lots l
       LEFT JOIN p ON p.lot_id = l.lot_id
       LEFT JOIN i ON i.lot_id = l.lot_id
       LEFT JOIN s ON s.lot_id = l.lot_id
     ),
     a AS (
       SELECT lot_id, lot_code, start_date, end_date,
              COUNT(DISTINCT production_id) AS production_run_count,
              SUM(quantity_produced) AS produced, SUM(units_planned) AS planned,
              SUM(downtime_min) AS downtime,
              BOOL_OR(line_issue) AS any_line_issue,
              COUNT(DISTINCT production_id) FILTER (WHERE line_issue) AS production_issue_count,
              COUNT(DISTINCT inspection_id) AS inspection_count,
              BOOL_OR(issue_flag) AS any_inspection_issue,
              COUNT(DISTINCT inspection_id) FILTER (WHERE issue_flag) AS inspection_issue_count,
              COUNT(DISTINCT shipping_id) AS shipment_count,
              SUM(qty_shipped) AS shipped,
              list_sort(list_distinct(array_agg(shipment_status) FILTER (WHERE shipment_status IS NOT NULL))) AS shipment_statuses,
              BOOL_OR(shipment_status IN ('On Hold', 'Backordered')) AS any_shipment_blocked
       FROM j GROUP BY lot_id, lot_code, start_date, end_date
     )
SELECT a.lot_id, a.lot_code, a.start_date, a.end_date,
       dc.has_production_data, a.production_run_count,
       CAST(a.produced AS BIGINT) AS total_units_produced,
       CAST(a.planned AS BIGINT) AS total_units_planned,
       CASE WHEN a.planned <> 0 THEN CAST(CAST(sign(a.produced) * sign(a.planned) * ((abs(a.produced) * 2000 + abs(a.planned)) // (abs(a.planned) * 2)) AS DECIMAL(25,0)) * 0.1 AS DECIMAL(26,1)) END AS attainment_pct,
       CAST(a.downtime AS BIGINT) AS total_downtime_min,
       a.any_line_issue, a.production_issue_count,
       dc.has_inspection_data, a.inspection_count, a.any_inspection_issue, a.inspection_issue_count,
       dc.has_shipping_data, a.shipment_count,
       CAST(a.shipped AS BIGINT) AS total_qty_shipped,
       a.shipment_statuses, a.any_shipment_blocked,
       dc.overall_completeness, dc.last_evaluated_at AS completeness_last_updated
FROM a LEFT JOIN data_completeness dc ON dc.lot_id = a.lot_id
