-- Registered lots with a flagged inspection and goods out (Shipped or Partial).
WITH f AS (SELECT lot_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM inspection_records) WHERE issue_flag GROUP BY lot_id),
     o AS (SELECT lot_id, COUNT(*) AS n, SUM(qty_shipped) AS qty, MAX(ship_date) AS last_date,
                  list_sort(list_distinct(array_agg(customer))) AS customers
           FROM (SELECT DISTINCT * FROM shipping_records) WHERE shipment_status IN ('Shipped', 'Partial') GROUP BY lot_id)
SELECT l.lot_id, l.lot_code, f.n AS flagged_inspections, o.n AS shipments_out, CAST(o.qty AS BIGINT) AS qty_out,
       o.last_date AS last_ship_date, o.customers
FROM lots l JOIN f ON f.lot_id = l.lot_id JOIN o ON o.lot_id = l.lot_id
