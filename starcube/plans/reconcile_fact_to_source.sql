-- Per country: source rows, rows the full-key load drops, and fact rows of both loads.
WITH a_country AS (
    SELECT DISTINCT country AS country_name, region, hdi_category, urbanization_rate, gdp_per_capita
    FROM indicator_rows
),
a_fact AS (
    SELECT s.country, COUNT(*) AS n
    FROM indicator_rows s JOIN a_country c ON s.country = c.country_name
    WHERE s.median_age IS NOT NULL AND s.education_level IS NOT NULL
      AND s.obesity_rate IS NOT NULL AND s.smoking_rate IS NOT NULL
      AND s.alcohol_consumption IS NOT NULL AND s.physical_activity_rate IS NOT NULL
      AND s.family_history_rate IS NOT NULL AND s.breastfeeding_rate IS NOT NULL
      AND s.healthcare_expenditure IS NOT NULL AND s.screening_rate IS NOT NULL
      AND s.access_to_care IS NOT NULL
    GROUP BY s.country
),
factors AS (
    SELECT DISTINCT obesity_rate, smoking_rate, alcohol_consumption, physical_activity_rate,
           family_history_rate, breastfeeding_rate
    FROM indicator_rows
),
care AS (
    SELECT DISTINCT healthcare_expenditure, screening_rate, access_to_care FROM indicator_rows
),
b_fact AS (
    SELECT s.country, COUNT(*) AS n
    FROM indicator_rows s
    JOIN factors f ON s.obesity_rate = f.obesity_rate AND s.smoking_rate = f.smoking_rate
    JOIN care h ON s.healthcare_expenditure = h.healthcare_expenditure AND s.screening_rate = h.screening_rate
    WHERE s.country IS NOT NULL AND s.median_age IS NOT NULL AND s.education_level IS NOT NULL
    GROUP BY s.country
),
base AS (
    SELECT country, COUNT(*) AS source_rows,
           COUNT(*) FILTER (WHERE country IS NULL OR median_age IS NULL OR education_level IS NULL
               OR obesity_rate IS NULL OR smoking_rate IS NULL OR alcohol_consumption IS NULL
               OR physical_activity_rate IS NULL OR family_history_rate IS NULL OR breastfeeding_rate IS NULL
               OR healthcare_expenditure IS NULL OR screening_rate IS NULL OR access_to_care IS NULL)
               AS dropped_rows
    FROM indicator_rows GROUP BY country
)
SELECT b.country, CAST(b.source_rows AS BIGINT) AS source_rows, CAST(b.dropped_rows AS BIGINT) AS dropped_rows,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS a_fact_rows, CAST(COALESCE(p.n, 0) AS BIGINT) AS b_fact_rows
FROM base b
LEFT JOIN a_fact a ON b.country = a.country
LEFT JOIN b_fact p ON b.country = p.country
