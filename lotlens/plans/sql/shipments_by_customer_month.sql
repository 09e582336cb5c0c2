-- Shipments, units and distinct lots per customer, month and status.
SELECT customer, CAST(date_trunc('month', ship_date) AS DATE) AS month, shipment_status,
       COUNT(*) AS shipments, CAST(SUM(qty_shipped) AS BIGINT) AS qty_shipped, COUNT(DISTINCT lot_id) AS lots
FROM (SELECT DISTINCT * FROM shipping_records)
GROUP BY ALL
