-- One row per non-NULL country name, attributes from its lowest source_row, numbered by name.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY country_name) AS BIGINT) AS country_id,
       country_name, region, hdi_category, urbanization_rate, gdp_per_capita
FROM (SELECT country AS country_name, region, hdi_category, urbanization_rate, gdp_per_capita,
             ROW_NUMBER() OVER (PARTITION BY country ORDER BY source_row) AS rn
      FROM indicator_rows WHERE country IS NOT NULL)
WHERE rn = 1
