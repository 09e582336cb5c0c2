-- Every run x inspection x shipment combination of the lots coded LOT-20240102-001.
SELECT l.lot_id, l.start_date, l.end_date, p.production_date, p.production_line, p.quantity_produced,
       i.inspection_date, i.inspection_result, i.issue_flag,
       s.ship_date, s.shipment_status, s.destination, dc.overall_completeness
FROM lots l
LEFT JOIN (SELECT DISTINCT * FROM production_records) p ON p.lot_id = l.lot_id
LEFT JOIN (SELECT DISTINCT * FROM inspection_records) i ON i.lot_id = l.lot_id
LEFT JOIN (SELECT DISTINCT * FROM shipping_records) s ON s.lot_id = l.lot_id
JOIN data_completeness dc ON dc.lot_id = l.lot_id
WHERE l.lot_code = 'LOT-20240102-001'
