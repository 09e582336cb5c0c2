-- Registry lot id of every export row by its normalized lot code.
WITH rows AS (
  SELECT 'production' AS log, source_file, source_row, lot_id FROM production_log
  UNION ALL
  SELECT 'shipping', source_file, source_row, lot_id FROM shipping_log
), coded AS (
  SELECT log, source_file, source_row, CASE WHEN regexp_full_match(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), 'LOT(-|_| +)[0-9]{8}(-|_| +)[0-9]+')
          AND try_strptime(regexp_extract(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), 'LOT(?:-|_| +)([0-9]{8})', 1), '%Y%m%d') IS NOT NULL
     THEN 'LOT-' || regexp_extract(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), 'LOT(?:-|_| +)([0-9]{8})', 1) || '-' ||
          lpad(coalesce(nullif(ltrim(regexp_extract(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), '([0-9]+)$', 1), '0'), ''), '0'),
               CAST(greatest(3, length(coalesce(nullif(ltrim(regexp_extract(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), '([0-9]+)$', 1), '0'), ''), '0'))) AS INTEGER), '0')
END AS lot_code FROM rows
), owners AS (
  SELECT lot_code, COUNT(*) AS n, MIN(lot_id) AS id FROM lots GROUP BY lot_code
)
SELECT c.log, c.source_file, c.source_row, c.lot_code, coalesce(o.n, 0) AS lot_count,
       CASE WHEN o.n = 1 THEN o.id END AS lot_id
FROM coded c LEFT JOIN owners o ON o.lot_code = c.lot_code
