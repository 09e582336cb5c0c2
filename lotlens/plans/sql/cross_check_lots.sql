-- One row per lot and contradiction among its records and dates.
WITH p AS (SELECT lot_id, MIN(production_date) AS lo, MAX(production_date) AS hi, SUM(quantity_produced) AS q
           FROM (SELECT DISTINCT production_id, lot_id, production_date, quantity_produced FROM production_records) GROUP BY lot_id),
     i AS (SELECT lot_id, MIN(inspection_date) AS lo FROM inspection_records GROUP BY lot_id),
     s AS (SELECT lot_id, MIN(ship_date) AS lo, SUM(qty_shipped) AS q
           FROM (SELECT DISTINCT shipping_id, lot_id, ship_date, qty_shipped FROM shipping_records WHERE shipment_status IN ('Shipped', 'Partial')) GROUP BY lot_id)
SELECT l.lot_id, l.lot_code, 'produced before opening' AS conflict, CAST(l.start_date - p.lo AS BIGINT) AS excess FROM lots l JOIN p USING (lot_id) WHERE p.lo < l.start_date
UNION ALL
SELECT l.lot_id, l.lot_code, 'produced after closing', CAST(p.hi - l.end_date AS BIGINT) FROM lots l JOIN p USING (lot_id) WHERE p.hi > l.end_date
UNION ALL
SELECT l.lot_id, l.lot_code, 'inspected before production', CAST(p.lo - i.lo AS BIGINT) FROM lots l JOIN p USING (lot_id) JOIN i USING (lot_id) WHERE i.lo < p.lo
UNION ALL
SELECT l.lot_id, l.lot_code, 'shipped before production', CAST(p.lo - s.lo AS BIGINT) FROM lots l JOIN p USING (lot_id) JOIN s USING (lot_id) WHERE s.lo < p.lo
UNION ALL
SELECT l.lot_id, l.lot_code, 'shipped more than produced', CAST(s.q - p.q AS BIGINT) FROM lots l JOIN p USING (lot_id) JOIN s USING (lot_id) WHERE s.q > p.q
