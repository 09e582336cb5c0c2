-- Lots and records created from 8 to 15 December 2025 (UTC), and each lot's score at both times.
WITH p AS (SELECT DISTINCT production_id, lot_id, created_at, production_date, quantity_produced FROM production_records WHERE created_at < TIMESTAMPTZ '2025-12-15 00:00:00+00'),
     i AS (SELECT DISTINCT inspection_id, lot_id, created_at, inspection_date, issue_flag FROM inspection_records WHERE created_at < TIMESTAMPTZ '2025-12-15 00:00:00+00'),
     s AS (SELECT DISTINCT shipping_id, lot_id, created_at, ship_date, qty_shipped FROM shipping_records WHERE created_at < TIMESTAMPTZ '2025-12-15 00:00:00+00'),
     np AS (SELECT lot_id, COUNT(*) AS n, SUM(quantity_produced) AS q, COUNT(*) FILTER (WHERE production_date < DATE '2025-12-08') AS b FROM p WHERE created_at >= TIMESTAMPTZ '2025-12-08 00:00:00+00' GROUP BY lot_id),
     ni AS (SELECT lot_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE issue_flag) AS q, COUNT(*) FILTER (WHERE inspection_date < DATE '2025-12-08') AS b FROM i WHERE created_at >= TIMESTAMPTZ '2025-12-08 00:00:00+00' GROUP BY lot_id),
     ns AS (SELECT lot_id, COUNT(*) AS n, SUM(qty_shipped) AS q, COUNT(*) FILTER (WHERE ship_date < DATE '2025-12-08') AS b FROM s WHERE created_at >= TIMESTAMPTZ '2025-12-08 00:00:00+00' GROUP BY lot_id),
     l AS (SELECT lot_id, lot_code, created_at >= TIMESTAMPTZ '2025-12-08 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-12-15 00:00:00+00' AS new_lot FROM lots),
     scored AS (
       SELECT l.*, np.n AS pn, np.q AS pq, np.b AS pb, ni.n AS inn, ni.q AS iq, ni.b AS ib, ns.n AS sn, ns.q AS sq, ns.b AS sb,
              CAST(l.lot_id IN (SELECT lot_id FROM p WHERE lot_id IS NOT NULL AND created_at < TIMESTAMPTZ '2025-12-08 00:00:00+00') AS INT)
              + CAST(l.lot_id IN (SELECT lot_id FROM i WHERE lot_id IS NOT NULL AND created_at < TIMESTAMPTZ '2025-12-08 00:00:00+00') AS INT)
              + CAST(l.lot_id IN (SELECT lot_id FROM s WHERE lot_id IS NOT NULL AND created_at < TIMESTAMPTZ '2025-12-08 00:00:00+00') AS INT) AS had,
              CAST(l.lot_id IN (SELECT lot_id FROM p WHERE lot_id IS NOT NULL) AS INT) + CAST(l.lot_id IN (SELECT lot_id FROM i WHERE lot_id IS NOT NULL) AS INT)
              + CAST(l.lot_id IN (SELECT lot_id FROM s WHERE lot_id IS NOT NULL) AS INT) AS has
       FROM l LEFT JOIN np USING (lot_id) LEFT JOIN ni USING (lot_id) LEFT JOIN ns USING (lot_id))
SELECT lot_id, lot_code, new_lot, COALESCE(pn, 0) AS new_runs, CAST(COALESCE(pq, 0) AS BIGINT) AS new_units, COALESCE(inn, 0) AS new_inspections,
       COALESCE(iq, 0) AS new_flagged_inspections, COALESCE(sn, 0) AS new_shipments, CAST(COALESCE(sq, 0) AS BIGINT) AS new_qty_shipped,
       COALESCE(pb, 0) + COALESCE(ib, 0) + COALESCE(sb, 0) AS backdated_records,
       CAST(round(had * 100.0 / 3) AS SMALLINT) AS score_before, CAST(round(has * 100.0 / 3) AS SMALLINT) AS score_after
FROM scored WHERE new_lot OR pn > 0 OR inn > 0 OR sn > 0
