-- Full-key mortality rollup with GROUPING_ID (0 = both keys, 1 = region, 3 = total).
WITH country_dim AS (
    SELECT DISTINCT country AS country_name, region, hdi_category,
           urbanization_rate, gdp_per_capita
    FROM indicator_rows
),
fact AS (
    SELECT c.region, c.hdi_category, s.breast_cancer_cases, s.breast_cancer_deaths, s.mortality_rate
    FROM indicator_rows s
    JOIN country_dim c ON s.country = c.country_name
    WHERE s.median_age IS NOT NULL AND s.education_level IS NOT NULL
      AND s.obesity_rate IS NOT NULL AND s.smoking_rate IS NOT NULL
      AND s.alcohol_consumption IS NOT NULL AND s.physical_activity_rate IS NOT NULL
      AND s.family_history_rate IS NOT NULL AND s.breastfeeding_rate IS NOT NULL
      AND s.healthcare_expenditure IS NOT NULL AND s.screening_rate IS NOT NULL
      AND s.access_to_care IS NOT NULL
)
SELECT region, hdi_category,
       CAST(GROUPING_ID(region, hdi_category) AS INTEGER) AS grouping_id,
       CAST(COUNT(*) AS BIGINT) AS countries,
       CAST(SUM(breast_cancer_cases) AS BIGINT) AS total_cases,
       CAST(SUM(breast_cancer_deaths) AS BIGINT) AS total_deaths,
       CAST(CAST((2 * CAST(SUM(mortality_rate) * 100 AS HUGEINT) + COUNT(mortality_rate))
                 // NULLIF(2 * COUNT(mortality_rate), 0) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2))
           AS avg_mortality_rate
FROM fact
GROUP BY ROLLUP (region, hdi_category)
