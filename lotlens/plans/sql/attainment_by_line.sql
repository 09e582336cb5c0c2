-- Units produced against planned per stored line label, over all distinct runs.
SELECT production_line, COUNT(*) AS runs,
       CAST(SUM(quantity_produced) AS BIGINT) AS total_units_produced,
       CAST(SUM(units_planned) AS BIGINT) AS total_units_planned,
       CASE WHEN SUM(units_planned) <> 0 THEN CAST(CAST(sign(SUM(quantity_produced)) * sign(SUM(units_planned)) * ((abs(SUM(quantity_produced)) * 2000 + abs(SUM(units_planned))) // (abs(SUM(units_planned)) * 2)) AS DECIMAL(25,0)) * 0.1 AS DECIMAL(26,1)) END AS attainment_pct
FROM (SELECT DISTINCT * FROM production_records)
GROUP BY production_line
