-- Per lot with shipments: count, units, latest ship date and its status, any blocked.
SELECT lot_id, COUNT(*) AS shipments, CAST(SUM(qty_shipped) AS BIGINT) AS qty_shipped,
       MAX(ship_date) AS latest_ship_date,
       arg_max(shipment_status, (ship_date, shipping_id)) AS latest_status,
       BOOL_OR(shipment_status IN ('On Hold', 'Backordered')) AS any_blocked
FROM (SELECT DISTINCT * FROM shipping_records) WHERE lot_id IS NOT NULL
GROUP BY lot_id
