-- Lots whose stored completeness row is missing or disagrees with the records.
WITH f AS (
  SELECT l.lot_id,
         EXISTS (SELECT 1 FROM production_records p WHERE p.lot_id = l.lot_id) AS has_production_data,
         EXISTS (SELECT 1 FROM inspection_records i WHERE i.lot_id = l.lot_id) AS has_inspection_data,
         EXISTS (SELECT 1 FROM shipping_records s WHERE s.lot_id = l.lot_id) AS has_shipping_data
  FROM lots l
), c AS (
  SELECT *, CAST(round(100.0 * (CAST(has_production_data AS INT) + CAST(has_inspection_data AS INT) + CAST(has_shipping_data AS INT)) / 3) AS SMALLINT) AS score FROM f
)
SELECT c.lot_id, d.lot_id IS NULL AS missing_row,
       d.has_production_data AS stored_production, d.has_inspection_data AS stored_inspection,
       d.has_shipping_data AS stored_shipping, d.overall_completeness AS stored_score,
       c.has_production_data AS current_production, c.has_inspection_data AS current_inspection,
       c.has_shipping_data AS current_shipping, c.score AS current_score
FROM c LEFT JOIN data_completeness d ON d.lot_id = c.lot_id
WHERE d.lot_id IS NULL
   OR d.has_production_data IS DISTINCT FROM c.has_production_data
   OR d.has_inspection_data IS DISTINCT FROM c.has_inspection_data
   OR d.has_shipping_data IS DISTINCT FROM c.has_shipping_data
   OR d.overall_completeness IS DISTINCT FROM c.score
