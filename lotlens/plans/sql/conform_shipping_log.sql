-- Typed shipping columns of every export row, with the source columns that cannot be read.
WITH c AS (
  SELECT source_file, source_row,
         CASE WHEN regexp_full_match(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), 'LOT(-|_| +)[0-9]{8}(-|_| +)[0-9]+')
          AND try_strptime(regexp_extract(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), 'LOT(?:-|_| +)([0-9]{8})', 1), '%Y%m%d') IS NOT NULL
     THEN 'LOT-' || regexp_extract(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), 'LOT(?:-|_| +)([0-9]{8})', 1) || '-' ||
          lpad(coalesce(nullif(ltrim(regexp_extract(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), '([0-9]+)$', 1), '0'), ''), '0'),
               CAST(greatest(3, length(coalesce(nullif(ltrim(regexp_extract(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), '([0-9]+)$', 1), '0'), ''), '0'))) AS INTEGER), '0')
END AS lot_code,
         CAST(CASE WHEN regexp_full_match(regexp_replace(ship_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(regexp_replace(ship_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')
          WHEN regexp_full_match(regexp_replace(ship_date, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(regexp_replace(ship_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y')
          WHEN regexp_full_match(regexp_replace(ship_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?') THEN try_strptime(substr(regexp_replace(ship_date, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') END AS DATE) AS ship_date_p,
         CASE WHEN coalesce(regexp_replace(sales_order, '^\s+|\s+$', '', 'g'), '') <> '' THEN regexp_replace(sales_order, '^\s+|\s+$', '', 'g') END AS so,
         CASE lower(regexp_replace(regexp_replace(customer, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) WHEN 'acme rail' THEN 'Acme Rail' WHEN 'midwest conveyors' THEN 'Midwest Conveyors' WHEN 'northstar ag' THEN 'NorthStar Ag' WHEN 'prairie pumps' THEN 'Prairie Pumps' WHEN 'rivertown hvac' THEN 'Rivertown HVAC' WHEN lower(coalesce((SELECT customer FROM shipping_records WHERE customer LIKE '% Internal' GROUP BY customer ORDER BY count(DISTINCT shipping_id) DESC, customer LIMIT 1), '')) THEN coalesce((SELECT customer FROM shipping_records WHERE customer LIKE '% Internal' GROUP BY customer ORDER BY count(DISTINCT shipping_id) DESC, customer LIMIT 1), '') END AS customer_c,
         CASE lower(regexp_replace(regexp_replace(destination, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) WHEN 'ia' THEN 'IA' WHEN 'il' THEN 'IL' WHEN 'in' THEN 'IN' WHEN 'mi' THEN 'MI' WHEN 'oh' THEN 'OH' WHEN 'wi' THEN 'WI' END AS destination_c,
         coalesce(regexp_replace(carrier, '^\s+|\s+$', '', 'g'), '') <> '' AS carrier_given,
         CASE lower(regexp_replace(regexp_replace(carrier, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) WHEN 'ups freight' THEN 'UPS Freight' WHEN 'fedex freight' THEN 'FedEx Freight' WHEN 'xpo' THEN 'XPO' WHEN 'old dominion' THEN 'Old Dominion' WHEN 'local truck' THEN 'Local Truck' END AS carrier_c,
         CASE WHEN coalesce(regexp_replace(bol_number, '^\s+|\s+$', '', 'g'), '') <> '' THEN regexp_replace(bol_number, '^\s+|\s+$', '', 'g') END AS bol,
         CASE WHEN coalesce(regexp_replace(tracking_pro, '^\s+|\s+$', '', 'g'), '') <> '' THEN regexp_replace(tracking_pro, '^\s+|\s+$', '', 'g') END AS pro,
         CASE WHEN coalesce(regexp_replace(qty_shipped, '^\s+|\s+$', '', 'g'), '') = '' THEN 0 ELSE CASE WHEN (regexp_full_match(regexp_replace(qty_shipped, '^\s+|\s+$', '', 'g'), '[0-9]+') OR regexp_full_match(regexp_replace(qty_shipped, '^\s+|\s+$', '', 'g'), '[0-9]{1,3}(,[0-9]{3})+'))
          AND TRY_CAST(replace(regexp_replace(qty_shipped, '^\s+|\s+$', '', 'g'), ',', '') AS HUGEINT) <= 2147483647
     THEN CAST(replace(regexp_replace(qty_shipped, '^\s+|\s+$', '', 'g'), ',', '') AS INTEGER) END END AS qty,
         CASE lower(regexp_replace(regexp_replace(shipment_status, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) WHEN 'shipped' THEN 'Shipped' WHEN 'partial' THEN 'Partial' WHEN 'on hold' THEN 'On Hold' WHEN 'backordered' THEN 'Backordered' END AS status,
         CASE WHEN coalesce(regexp_replace(hold_reason, '^\s+|\s+$', '', 'g'), '') <> '' THEN regexp_replace(hold_reason, '^\s+|\s+$', '', 'g') END AS reason,
         shipping_notes
  FROM shipping_log
), p AS (
  SELECT *,
         coalesce(length(reason) > 100, FALSE) OR (status = 'On Hold' AND reason IS NULL) AS reason_fails,
         list_filter([
           CASE WHEN coalesce(length(bol) > 20, FALSE) THEN 'bol_number' END,
           CASE WHEN carrier_given AND carrier_c IS NULL THEN 'carrier' END,
           CASE WHEN customer_c IS NULL THEN 'customer' END,
           CASE WHEN destination_c IS NULL THEN 'destination' END,
           CASE WHEN coalesce(length(reason) > 100, FALSE) OR (status = 'On Hold' AND reason IS NULL) THEN 'hold_reason' END,
           CASE WHEN lot_code IS NULL THEN 'lot_id' END,
           CASE WHEN qty IS NULL THEN 'qty_shipped' END,
           CASE WHEN coalesce(length(so) > 20, FALSE) THEN 'sales_order' END,
           CASE WHEN ship_date_p IS NULL THEN 'ship_date' END,
           CASE WHEN status IS NULL THEN 'shipment_status' END,
           CASE WHEN coalesce(length(pro) > 50, FALSE) THEN 'tracking_pro' END
         ], lambda x: x IS NOT NULL) AS problems
  FROM c
)
SELECT source_file, source_row, lot_code, ship_date_p AS ship_date,
       CASE WHEN length(so) <= 20 THEN so END AS sales_order, customer_c AS customer, destination_c AS destination,
       carrier_c AS carrier, CASE WHEN length(bol) <= 20 THEN bol END AS bol_number,
       CASE WHEN length(pro) <= 50 THEN pro END AS tracking_pro, qty AS qty_shipped, status AS shipment_status,
       CASE WHEN NOT reason_fails THEN reason END AS hold_reason, shipping_notes, problems, len(problems) = 0 AS readable
FROM p
