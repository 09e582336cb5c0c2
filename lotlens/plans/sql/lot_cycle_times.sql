-- Days from each lot's opening to its first run, first inspection and first shipment.
WITH p AS (SELECT lot_id, MIN(production_date) AS d FROM production_records GROUP BY lot_id),
     i AS (SELECT lot_id, MIN(inspection_date) AS d FROM inspection_records GROUP BY lot_id),
     s AS (SELECT lot_id, MIN(ship_date) AS d FROM shipping_records GROUP BY lot_id)
SELECT l.lot_id, l.lot_code, l.start_date, p.d AS first_run_date, i.d AS first_inspection_date,
       s.d AS first_ship_date,
       CAST(p.d - l.start_date AS INTEGER) AS days_to_first_run,
       CAST(i.d - l.start_date AS INTEGER) AS days_to_first_inspection,
       CAST(s.d - l.start_date AS INTEGER) AS days_to_first_ship
FROM lots l LEFT JOIN p USING (lot_id) LEFT JOIN i USING (lot_id) LEFT JOIN s USING (lot_id)
