-- Countries reported with two or more distinct attribute tuples.
SELECT country, CAST(COUNT(*) AS BIGINT) AS tuples, CAST(SUM(n) AS BIGINT) AS rows
FROM (SELECT country, region, hdi_category, urbanization_rate, gdp_per_capita, COUNT(*) AS n
      FROM indicator_rows WHERE country IS NOT NULL
      GROUP BY country, region, hdi_category, urbanization_rate, gdp_per_capita)
GROUP BY country
HAVING COUNT(*) > 1
