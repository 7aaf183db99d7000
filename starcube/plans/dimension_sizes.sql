-- Exact row counts of the four full-key dimensions (distinct tuples; NULLs equal).
SELECT 'dim_country' AS dimension, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT country, region, hdi_category, urbanization_rate, gdp_per_capita FROM indicator_rows)
UNION ALL
SELECT 'dim_demographics', CAST(COUNT(*) AS BIGINT)
FROM (SELECT DISTINCT median_age, education_level FROM indicator_rows)
UNION ALL
SELECT 'dim_health_factors', CAST(COUNT(*) AS BIGINT)
FROM (SELECT DISTINCT obesity_rate, smoking_rate, alcohol_consumption, physical_activity_rate,
             family_history_rate, breastfeeding_rate FROM indicator_rows)
UNION ALL
SELECT 'dim_healthcare', CAST(COUNT(*) AS BIGINT)
FROM (SELECT DISTINCT healthcare_expenditure, screening_rate, access_to_care FROM indicator_rows)
