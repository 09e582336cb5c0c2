-- Stored completeness with the lots that may be out of date rescored at 2026-03-01 UTC.
WITH changes AS (
  SELECT lot_id, greatest(created_at, updated_at) AS t FROM production_records
  UNION ALL SELECT lot_id, greatest(created_at, updated_at) FROM inspection_records
  UNION ALL SELECT lot_id, greatest(created_at, updated_at) FROM shipping_records
), newest AS (SELECT lot_id, MAX(t) AS newest_change FROM changes WHERE lot_id IS NOT NULL GROUP BY lot_id),
touched AS (
  SELECT l.lot_id FROM lots l
  LEFT JOIN data_completeness d ON d.lot_id = l.lot_id
  LEFT JOIN newest n ON n.lot_id = l.lot_id
  WHERE d.lot_id IS NULL OR n.newest_change > d.last_evaluated_at
), f AS (
  SELECT l.lot_id,
         EXISTS (SELECT 1 FROM production_records p WHERE p.lot_id = l.lot_id) AS has_production_data,
         EXISTS (SELECT 1 FROM inspection_records i WHERE i.lot_id = l.lot_id) AS has_inspection_data,
         EXISTS (SELECT 1 FROM shipping_records s WHERE s.lot_id = l.lot_id) AS has_shipping_data
  FROM lots l
  WHERE l.lot_id IN (SELECT lot_id FROM touched)
)
SELECT * FROM data_completeness WHERE lot_id NOT IN (SELECT lot_id FROM touched)
UNION ALL
SELECT lot_id, has_production_data, has_inspection_data, has_shipping_data,
       CAST(round(100.0 * (CAST(has_production_data AS INT) + CAST(has_inspection_data AS INT) + CAST(has_shipping_data AS INT)) / 3) AS SMALLINT), TIMESTAMPTZ '2026-03-01 00:00:00+00'
FROM f
