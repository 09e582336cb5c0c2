-- Canonical LOT-YYYYMMDD-NNN form of every distinct typed lot string in either export.
WITH raw AS (
  SELECT DISTINCT lot_id AS raw_code
  FROM (SELECT lot_id FROM production_log UNION ALL SELECT lot_id FROM shipping_log)
  WHERE lot_id IS NOT NULL
), c AS (
  SELECT raw_code, CASE WHEN regexp_full_match(upper(regexp_replace(raw_code, '^\s+|\s+$', '', 'g')), 'LOT(-|_| +)[0-9]{8}(-|_| +)[0-9]+')
          AND try_strptime(regexp_extract(upper(regexp_replace(raw_code, '^\s+|\s+$', '', 'g')), 'LOT(?:-|_| +)([0-9]{8})', 1), '%Y%m%d') IS NOT NULL
     THEN 'LOT-' || regexp_extract(upper(regexp_replace(raw_code, '^\s+|\s+$', '', 'g')), 'LOT(?:-|_| +)([0-9]{8})', 1) || '-' ||
          lpad(coalesce(nullif(ltrim(regexp_extract(upper(regexp_replace(raw_code, '^\s+|\s+$', '', 'g')), '([0-9]+)$', 1), '0'), ''), '0'),
               CAST(greatest(3, length(coalesce(nullif(ltrim(regexp_extract(upper(regexp_replace(raw_code, '^\s+|\s+$', '', 'g')), '([0-9]+)$', 1), '0'), ''), '0'))) AS INTEGER), '0')
END AS lot_code FROM raw
)
SELECT raw_code, lot_code, lot_code IS NOT NULL AS readable FROM c
