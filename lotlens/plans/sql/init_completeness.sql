-- Stored completeness rows plus an all-false, score-0 row for each lot without one.
SELECT * FROM data_completeness
UNION ALL
SELECT l.lot_id, FALSE, FALSE, FALSE, CAST(0 AS SMALLINT), TIMESTAMPTZ '2026-03-01 00:00:00+00'
FROM lots l WHERE l.lot_id NOT IN (SELECT lot_id FROM data_completeness)
