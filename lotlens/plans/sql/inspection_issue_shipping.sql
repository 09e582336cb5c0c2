-- Flagged inspections paired with every shipment of their lot; unshipped lots keep a NULL row.
SELECT l.lot_id, l.lot_code, l.start_date, i.inspection_date, i.inspection_result, i.inspector_notes,
       s.ship_date, s.shipment_status, s.hold_reason, s.customer, s.destination, dc.overall_completeness
FROM lots l
JOIN (SELECT DISTINCT * FROM inspection_records) i ON i.lot_id = l.lot_id AND i.issue_flag
LEFT JOIN (SELECT DISTINCT * FROM shipping_records) s ON s.lot_id = l.lot_id
LEFT JOIN data_completeness dc ON dc.lot_id = l.lot_id
