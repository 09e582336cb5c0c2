-- Start-date alignment (2025-01-01 to 2025-01-31) with 'Data Missing' for absent functions.
SELECT l.lot_id, l.start_date, l.end_date,
       CASE WHEN p.production_id IS NULL THEN 'Data Missing' ELSE strftime(p.production_date, '%Y-%m-%d') END AS production_date,
       CASE WHEN p.production_id IS NULL THEN 'Data Missing' ELSE p.production_line END AS production_line,
       CASE WHEN p.production_id IS NULL THEN 'Data Missing' ELSE CAST(p.quantity_produced AS VARCHAR) END AS quantity_produced,
       CASE WHEN i.inspection_id IS NULL THEN 'Data Missing' ELSE i.inspection_result END AS inspection_result,
       CASE WHEN i.inspection_id IS NULL THEN 'Data Missing' ELSE CAST(i.issue_flag AS VARCHAR) END AS issue_flag,
       CASE WHEN s.shipping_id IS NULL THEN 'Data Missing' ELSE s.shipment_status END AS shipment_status
FROM lots l
LEFT JOIN (SELECT DISTINCT * FROM production_records) p ON p.lot_id = l.lot_id
LEFT JOIN (SELECT DISTINCT * FROM inspection_records) i ON i.lot_id = l.lot_id
LEFT JOIN (SELECT DISTINCT * FROM shipping_records) s ON s.lot_id = l.lot_id
WHERE l.start_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
