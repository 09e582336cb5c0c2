-- Shipments, lots and units per customer and status from lots with a flagged inspection.
SELECT customer, shipment_status, COUNT(*) AS shipments, COUNT(DISTINCT lot_id) AS lots,
       CAST(SUM(qty_shipped) AS BIGINT) AS qty_shipped
FROM (SELECT DISTINCT * FROM shipping_records) s
WHERE s.lot_id IN (SELECT lot_id FROM inspection_records WHERE issue_flag)
GROUP BY customer, shipment_status
