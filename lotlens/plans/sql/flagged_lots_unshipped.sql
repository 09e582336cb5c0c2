-- Registered lots with a flagged inspection and no shipment record at all.
SELECT l.lot_id, l.lot_code, l.start_date, l.end_date, COUNT(*) AS flagged_inspections,
       MIN(i.inspection_date) AS first_flagged_date, MAX(i.inspection_date) AS last_flagged_date
FROM lots l JOIN (SELECT DISTINCT * FROM inspection_records) i ON i.lot_id = l.lot_id AND i.issue_flag
WHERE NOT EXISTS (SELECT 1 FROM shipping_records s WHERE s.lot_id = l.lot_id)
GROUP BY l.lot_id, l.lot_code, l.start_date, l.end_date
