-- Distinct countries and rows by (region, hdi), by region and overall.
SELECT region, hdi_category, CAST(COUNT(DISTINCT country) AS BIGINT) AS countries,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM indicator_rows
GROUP BY ROLLUP (region, hdi_category)
