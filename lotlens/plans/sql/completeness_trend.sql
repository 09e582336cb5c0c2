-- Lots and their data as they stood at the end of each week.
WITH made AS (
  SELECT created_at FROM lots UNION ALL SELECT created_at FROM production_records
  UNION ALL SELECT created_at FROM inspection_records UNION ALL SELECT created_at FROM shipping_records),
weeks AS (
  SELECT CAST(UNNEST(generate_series(
    (SELECT date_trunc('week', MIN(created_at)) FROM lots), (SELECT date_trunc('week', MAX(created_at)) FROM made), INTERVAL 7 DAY)) AS DATE) AS week_start),
firsts AS (
  SELECT lot_id, MIN(created_at) AS registered,
         (SELECT MIN(created_at) FROM production_records p WHERE p.lot_id = l.lot_id) AS p,
         (SELECT MIN(created_at) FROM inspection_records i WHERE i.lot_id = l.lot_id) AS i,
         (SELECT MIN(created_at) FROM shipping_records s WHERE s.lot_id = l.lot_id) AS s
  FROM lots l GROUP BY lot_id),
scored AS (
  SELECT week_start, COALESCE(CAST(p < week_start + 7 AS INT), 0) + COALESCE(CAST(i < week_start + 7 AS INT), 0)
                     + COALESCE(CAST(s < week_start + 7 AS INT), 0) AS kinds
  FROM weeks JOIN firsts ON registered < week_start + 7)
SELECT week_start, COUNT(*) AS lots, COUNT(*) FILTER (kinds = 0) AS lots_0, COUNT(*) FILTER (kinds = 1) AS lots_33,
       COUNT(*) FILTER (kinds = 2) AS lots_67, COUNT(*) FILTER (kinds = 3) AS lots_100,
       CAST(((2000 * COUNT(*) FILTER (kinds = 3) + COUNT(*)) // (2 * COUNT(*))) / 10.0 AS DECIMAL(26, 1)) AS complete_pct
FROM scored GROUP BY week_start
