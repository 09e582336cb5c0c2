-- Lots without a stored completeness row or with a record changed after it was evaluated.
WITH changes AS (
  SELECT lot_id, greatest(created_at, updated_at) AS t FROM production_records
  UNION ALL SELECT lot_id, greatest(created_at, updated_at) FROM inspection_records
  UNION ALL SELECT lot_id, greatest(created_at, updated_at) FROM shipping_records
), newest AS (SELECT lot_id, MAX(t) AS newest_change FROM changes WHERE lot_id IS NOT NULL GROUP BY lot_id)
SELECT l.lot_id, d.lot_id IS NULL AS missing_row, n.newest_change
FROM lots l
LEFT JOIN data_completeness d ON d.lot_id = l.lot_id
LEFT JOIN newest n ON n.lot_id = l.lot_id
WHERE d.lot_id IS NULL OR n.newest_change > d.last_evaluated_at
