-- Runs, lots, units, attainment and flagged runs per part number.
SELECT part_number, COUNT(*) AS runs, COUNT(DISTINCT lot_id) AS lots,
       CAST(SUM(quantity_produced) AS BIGINT) AS total_units_produced,
       CAST(SUM(units_planned) AS BIGINT) AS total_units_planned,
       CASE WHEN SUM(units_planned) <> 0 THEN CAST(CAST(sign(SUM(quantity_produced)) * sign(SUM(units_planned)) * ((abs(SUM(quantity_produced)) * 2000 + abs(SUM(units_planned))) // (abs(SUM(units_planned)) * 2)) AS DECIMAL(25,0)) * 0.1 AS DECIMAL(26,1)) END AS attainment_pct,
       COUNT(*) FILTER (WHERE line_issue) AS issue_runs
FROM (SELECT DISTINCT * FROM production_records)
GROUP BY part_number
