-- Distinct country attribute tuples numbered in attribute order (NULLs last).
SELECT CAST(ROW_NUMBER() OVER (ORDER BY country_name ASC NULLS LAST, region ASC NULLS LAST,
           hdi_category ASC NULLS LAST, urbanization_rate ASC NULLS LAST, gdp_per_capita ASC NULLS LAST) AS BIGINT)
           AS country_id,
       country_name, region, hdi_category, urbanization_rate, gdp_per_capita
FROM (SELECT DISTINCT country AS country_name, region, hdi_category, urbanization_rate, gdp_per_capita
      FROM indicator_rows)
