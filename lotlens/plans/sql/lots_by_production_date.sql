-- Runs dated from 2025-01-01 to 2025-01-31 of registered lots, with their lot's inspections and shipments.
SELECT l.lot_id, p.production_date, p.production_line, p.quantity_produced,
       i.inspection_result, i.issue_flag, s.shipment_status
FROM lots l
JOIN (SELECT DISTINCT * FROM production_records) p ON p.lot_id = l.lot_id
LEFT JOIN (SELECT DISTINCT * FROM inspection_records) i ON i.lot_id = l.lot_id
LEFT JOIN (SELECT DISTINCT * FROM shipping_records) s ON s.lot_id = l.lot_id
WHERE p.production_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
