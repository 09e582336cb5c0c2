-- Lots with ids changed by the re-key mapping; re-keyed lots stamped at 2026-03-01 UTC.
SELECT COALESCE(m.new_id, l.lot_id) AS lot_id, l.lot_code, l.start_date, l.end_date, l.created_at,
       CASE WHEN m.new_id IS NOT NULL THEN TIMESTAMPTZ '2026-03-01 00:00:00+00' ELSE l.updated_at END AS updated_at
FROM lots l LEFT JOIN lot_rekeys m ON m.old_id = l.lot_id
