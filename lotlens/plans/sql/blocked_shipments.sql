-- Shipments on hold or backordered with their lot code, by ship date then id.
SELECT s.shipping_id, s.lot_id, l.lot_code, s.ship_date, s.shipment_status, s.customer, s.destination,
       s.qty_shipped, s.hold_reason
FROM (SELECT DISTINCT * FROM shipping_records) s LEFT JOIN lots l ON l.lot_id = s.lot_id
WHERE s.shipment_status IN ('On Hold', 'Backordered')
ORDER BY s.ship_date, s.shipping_id
