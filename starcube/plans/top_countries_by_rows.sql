-- The ten reported names with the most rows; share of all rows (NULL country included).
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, country) AS INTEGER) AS rank, country, rows,
       rows / (SELECT CAST(COUNT(*) AS DOUBLE) FROM indicator_rows) AS share
FROM (SELECT country, CAST(COUNT(*) AS BIGINT) AS rows FROM indicator_rows
      WHERE country IS NOT NULL GROUP BY country)
ORDER BY rows DESC, country
LIMIT 10
