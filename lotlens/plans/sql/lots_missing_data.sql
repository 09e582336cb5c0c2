-- Presence flags of lots whose stored score is below 100, lowest score first.
SELECT l.lot_id, l.start_date, l.end_date, dc.has_production_data, dc.has_inspection_data,
       dc.has_shipping_data, dc.overall_completeness
FROM lots l JOIN data_completeness dc ON dc.lot_id = l.lot_id
WHERE dc.overall_completeness < 100
ORDER BY dc.overall_completeness, l.lot_id
