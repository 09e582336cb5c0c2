-- Aligned records of lots opened from 2025-01-01 to 2025-01-31 inclusive.
SELECT l.lot_id, l.start_date, l.end_date, p.production_date, p.production_line, p.quantity_produced,
       i.inspection_result, i.issue_flag, s.shipment_status
FROM lots l
LEFT JOIN (SELECT DISTINCT * FROM production_records) p ON p.lot_id = l.lot_id
LEFT JOIN (SELECT DISTINCT * FROM inspection_records) i ON i.lot_id = l.lot_id
LEFT JOIN (SELECT DISTINCT * FROM shipping_records) s ON s.lot_id = l.lot_id
WHERE l.start_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
