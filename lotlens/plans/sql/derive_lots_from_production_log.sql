-- Lot registry entries implied by the production export: one per readable code.
WITH c AS (
  SELECT CASE WHEN regexp_full_match(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), 'LOT(-|_| +)[0-9]{8}(-|_| +)[0-9]+')
          AND try_strptime(regexp_extract(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), 'LOT(?:-|_| +)([0-9]{8})', 1), '%Y%m%d') IS NOT NULL
     THEN 'LOT-' || regexp_extract(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), 'LOT(?:-|_| +)([0-9]{8})', 1) || '-' ||
          lpad(coalesce(nullif(ltrim(regexp_extract(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), '([0-9]+)$', 1), '0'), ''), '0'),
               CAST(greatest(3, length(coalesce(nullif(ltrim(regexp_extract(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), '([0-9]+)$', 1), '0'), ''), '0'))) AS INTEGER), '0')
END AS lot_code, CAST(CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')
          WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y')
          WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?') THEN try_strptime(substr(regexp_replace(date, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') END AS DATE) AS d FROM production_log
)
SELECT c.lot_code, MIN(d) AS start_date, COUNT(*) AS log_rows,
       EXISTS (SELECT 1 FROM lots l WHERE l.lot_code = c.lot_code) AS in_registry
FROM c WHERE lot_code IS NOT NULL AND d IS NOT NULL
GROUP BY c.lot_code
