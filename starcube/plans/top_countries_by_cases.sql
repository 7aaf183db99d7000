-- The ten reported names with the largest case totals.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_cases DESC, country) AS INTEGER) AS rank, country, total_cases
FROM (SELECT country, CAST(SUM(breast_cancer_cases) AS BIGINT) AS total_cases FROM indicator_rows
      WHERE country IS NOT NULL GROUP BY country HAVING SUM(breast_cancer_cases) IS NOT NULL)
ORDER BY total_cases DESC, country
LIMIT 10
