-- Number of lots per presence pattern of production, inspection and shipping data.
WITH f AS (
  SELECT l.lot_id,
         EXISTS (SELECT 1 FROM production_records p WHERE p.lot_id = l.lot_id) AS has_production_data,
         EXISTS (SELECT 1 FROM inspection_records i WHERE i.lot_id = l.lot_id) AS has_inspection_data,
         EXISTS (SELECT 1 FROM shipping_records s WHERE s.lot_id = l.lot_id) AS has_shipping_data
  FROM lots l
)
SELECT has_production_data, has_inspection_data, has_shipping_data,
       CAST(round(100.0 * (CAST(has_production_data AS INT) + CAST(has_inspection_data AS INT) + CAST(has_shipping_data AS INT)) / 3) AS SMALLINT) AS overall_completeness, COUNT(*) AS lots
FROM f GROUP BY ALL
