WITH i AS (SELECT DISTINCT inspection_id, lot_id, inspection_date, inspection_result, issue_flag FROM inspection_records),
s AS (SELECT DISTINCT shipping_id, lot_id, ship_date, shipment_status, customer, qty_shipped FROM shipping_records),
ranked AS (
    SELECT s.shipping_id, i.*, row_number() OVER (PARTITION BY s.shipping_id ORDER BY i.inspection_date DESC, i.inspection_id DESC) AS n
    FROM s JOIN i ON i.lot_id = s.lot_id AND i.inspection_date <= s.ship_date
)
SELECT s.*, r.inspection_id, r.inspection_date, r.inspection_result, r.issue_flag,
    EXISTS (SELECT 1 FROM i WHERE i.lot_id = s.lot_id AND i.issue_flag AND i.inspection_date > s.ship_date) AS flagged_later
FROM s LEFT JOIN ranked r ON r.shipping_id = s.shipping_id AND r.n = 1
