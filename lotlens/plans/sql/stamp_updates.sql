-- Last update of each stored run, with created_at kept and updated_at set to 2026-03-01 UTC.
WITH u AS (
  SELECT * FROM production_changes WHERE op = 'update'
  QUALIFY row_number() OVER (PARTITION BY production_id ORDER BY seq DESC) = 1
), s AS (SELECT DISTINCT production_id, created_at FROM production_records)
SELECT u.production_id, u.lot_id, u.production_date, u.production_line, u.quantity_produced, u.shift,
       u.part_number, u.units_planned, u.downtime_min, u.line_issue, u.primary_issue, u.supervisor_notes,
       s.created_at, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS updated_at
FROM u JOIN s ON s.production_id = u.production_id
