-- Customers of every lot that holds runs of one part.
WITH suspects AS (
  SELECT lot_id, CAST(SUM(quantity_produced) AS BIGINT) AS suspect_units
  FROM (SELECT DISTINCT * FROM production_records) WHERE part_number = 'KP-1040-A' AND lot_id IS NOT NULL GROUP BY lot_id)
SELECT s.lot_id, h.customer, ANY_VALUE(l.lot_code) AS lot_code, ANY_VALUE(s.suspect_units) AS suspect_units,
       CAST(COALESCE(SUM(h.qty_shipped) FILTER (h.shipment_status IN ('Shipped', 'Partial')), 0) AS BIGINT) AS qty_out,
       MIN(h.ship_date) FILTER (h.shipment_status IN ('Shipped', 'Partial')) AS first_out,
       MAX(h.ship_date) FILTER (h.shipment_status IN ('Shipped', 'Partial')) AS last_out,
       CAST(COALESCE(SUM(h.qty_shipped) FILTER (h.shipment_status NOT IN ('Shipped', 'Partial')), 0) AS BIGINT) AS qty_waiting,
       s.lot_id IN (SELECT lot_id FROM inspection_records WHERE issue_flag AND lot_id IS NOT NULL) AS any_inspection_issue
FROM suspects s LEFT JOIN (SELECT DISTINCT * FROM shipping_records) h USING (lot_id) LEFT JOIN (SELECT DISTINCT * FROM lots) l USING (lot_id)
GROUP BY s.lot_id, h.customer
