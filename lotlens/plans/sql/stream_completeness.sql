-- Presence flags and score of every lot once every record has arrived.
SELECT l.lot_id,
       EXISTS (SELECT 1 FROM production_records p WHERE p.lot_id = l.lot_id) AS has_production_data,
       EXISTS (SELECT 1 FROM inspection_records i WHERE i.lot_id = l.lot_id) AS has_inspection_data,
       EXISTS (SELECT 1 FROM shipping_records s WHERE s.lot_id = l.lot_id) AS has_shipping_data,
       CAST(round(100.0 * (
         CAST(EXISTS (SELECT 1 FROM production_records p WHERE p.lot_id = l.lot_id) AS INT)
         + CAST(EXISTS (SELECT 1 FROM inspection_records i WHERE i.lot_id = l.lot_id) AS INT)
         + CAST(EXISTS (SELECT 1 FROM shipping_records s WHERE s.lot_id = l.lot_id) AS INT)) / 3) AS SMALLINT) AS overall_completeness
FROM lots l
