-- Region labels (NULL included) that the numeric recode sends to 0.
SELECT region, CAST(COUNT(*) AS BIGINT) AS rows
FROM indicator_rows
WHERE region IS NULL
   OR region NOT IN ('NORTH AMERICA', 'EUROPE', 'ASIA', 'SOUTH AMERICA', 'AFRICA', 'OCEANIA')
GROUP BY region
