-- Flagged inspections of registered lots with each shipment of the lot, by lot and ship date.
SELECT l.lot_id, i.inspection_result, i.issue_flag, s.shipment_status, s.ship_date, s.destination
FROM lots l
JOIN (SELECT DISTINCT * FROM inspection_records) i ON i.lot_id = l.lot_id
LEFT JOIN (SELECT DISTINCT * FROM shipping_records) s ON s.lot_id = l.lot_id
WHERE i.issue_flag = TRUE
ORDER BY l.lot_id, s.ship_date NULLS LAST
