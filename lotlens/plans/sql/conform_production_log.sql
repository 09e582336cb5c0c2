-- Typed production columns of every export row, with the source columns that cannot be read.
WITH c AS (
  SELECT source_file, source_row,
         CASE WHEN regexp_full_match(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), 'LOT(-|_| +)[0-9]{8}(-|_| +)[0-9]+')
          AND try_strptime(regexp_extract(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), 'LOT(?:-|_| +)([0-9]{8})', 1), '%Y%m%d') IS NOT NULL
     THEN 'LOT-' || regexp_extract(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), 'LOT(?:-|_| +)([0-9]{8})', 1) || '-' ||
          lpad(coalesce(nullif(ltrim(regexp_extract(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), '([0-9]+)$', 1), '0'), ''), '0'),
               CAST(greatest(3, length(coalesce(nullif(ltrim(regexp_extract(upper(regexp_replace(lot_id, '^\s+|\s+$', '', 'g')), '([0-9]+)$', 1), '0'), ''), '0'))) AS INTEGER), '0')
END AS lot_code,
         CAST(CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')
          WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y')
          WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?') THEN try_strptime(substr(regexp_replace(date, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') END AS DATE) AS production_date,
         CASE lower(regexp_replace(production_line, '^\s+|\s+$', '', 'g')) WHEN 'line 1' THEN 'Line 1' WHEN 'line 2' THEN 'Line 2' WHEN 'line 3' THEN 'Line 3' WHEN 'line 4' THEN 'Line 4' END AS line,
         CASE lower(regexp_replace(shift, '^\s+|\s+$', '', 'g')) WHEN 'day' THEN 'Day' WHEN 'swing' THEN 'Swing' WHEN 'night' THEN 'Night' END AS shift_c,
         CASE WHEN length(regexp_replace(part_number, '^\s+|\s+$', '', 'g')) BETWEEN 1 AND 20 THEN regexp_replace(part_number, '^\s+|\s+$', '', 'g') END AS part,
         CASE WHEN (regexp_full_match(regexp_replace(units_planned, '^\s+|\s+$', '', 'g'), '[0-9]+') OR regexp_full_match(regexp_replace(units_planned, '^\s+|\s+$', '', 'g'), '[0-9]{1,3}(,[0-9]{3})+'))
          AND TRY_CAST(replace(regexp_replace(units_planned, '^\s+|\s+$', '', 'g'), ',', '') AS HUGEINT) <= 2147483647
     THEN CAST(replace(regexp_replace(units_planned, '^\s+|\s+$', '', 'g'), ',', '') AS INTEGER) END AS planned,
         CASE WHEN (regexp_full_match(regexp_replace(units_actual, '^\s+|\s+$', '', 'g'), '[0-9]+') OR regexp_full_match(regexp_replace(units_actual, '^\s+|\s+$', '', 'g'), '[0-9]{1,3}(,[0-9]{3})+'))
          AND TRY_CAST(replace(regexp_replace(units_actual, '^\s+|\s+$', '', 'g'), ',', '') AS HUGEINT) <= 2147483647
     THEN CAST(replace(regexp_replace(units_actual, '^\s+|\s+$', '', 'g'), ',', '') AS INTEGER) END AS produced,
         CASE WHEN coalesce(regexp_replace(downtime_min, '^\s+|\s+$', '', 'g'), '') = '' THEN 0
              WHEN regexp_full_match(regexp_replace(downtime_min, '^\s+|\s+$', '', 'g'), '[0-9]+(\.0+)?')
                   AND TRY_CAST(regexp_replace(regexp_replace(downtime_min, '^\s+|\s+$', '', 'g'), '\.0+$', '') AS HUGEINT) <= 32767
              THEN CAST(regexp_replace(regexp_replace(downtime_min, '^\s+|\s+$', '', 'g'), '\.0+$', '') AS INTEGER) END AS downtime,
         CASE WHEN coalesce(regexp_replace(line_issue, '^\s+|\s+$', '', 'g'), '') = '' THEN FALSE
              WHEN lower(regexp_replace(line_issue, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', 'true') THEN TRUE
              WHEN lower(regexp_replace(line_issue, '^\s+|\s+$', '', 'g')) IN ('no', 'n', 'false') THEN FALSE END AS flag,
         coalesce(regexp_replace(primary_issue, '^\s+|\s+$', '', 'g'), '') <> '' AS cause_given,
         CASE lower(regexp_replace(primary_issue, '^\s+|\s+$', '', 'g')) WHEN 'changeover delay' THEN 'Changeover delay' WHEN 'material shortage' THEN 'Material shortage' WHEN 'operator training' THEN 'Operator training' WHEN 'quality hold' THEN 'Quality hold' WHEN 'sensor fault' THEN 'Sensor fault' WHEN 'tool wear' THEN 'Tool wear' END AS cause,
         supervisor_notes
  FROM production_log
), p AS (
  SELECT *, cause_given AND (cause IS NULL OR flag = FALSE) AS cause_fails,
         list_filter([
           CASE WHEN date_p IS NULL THEN 'date' END,
           CASE WHEN downtime IS NULL THEN 'downtime_min' END,
           CASE WHEN flag IS NULL THEN 'line_issue' END,
           CASE WHEN lot_code IS NULL THEN 'lot_id' END,
           CASE WHEN part IS NULL THEN 'part_number' END,
           CASE WHEN cause_given AND (cause IS NULL OR flag = FALSE) THEN 'primary_issue' END,
           CASE WHEN line IS NULL THEN 'production_line' END,
           CASE WHEN shift_c IS NULL THEN 'shift' END,
           CASE WHEN produced IS NULL THEN 'units_actual' END,
           CASE WHEN planned IS NULL THEN 'units_planned' END
         ], lambda x: x IS NOT NULL) AS problems
  FROM (SELECT *, production_date AS date_p FROM c)
)
SELECT source_file, source_row, lot_code, production_date, line AS production_line, shift_c AS shift,
       part AS part_number, planned AS units_planned, produced AS quantity_produced,
       CAST(downtime AS SMALLINT) AS downtime_min, flag AS line_issue,
       CASE WHEN cause_given AND NOT coalesce(cause_fails, FALSE) THEN cause END AS primary_issue,
       supervisor_notes, problems, len(problems) = 0 AS readable
FROM p
