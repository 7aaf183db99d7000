-- Outcomes of the full-key fact by region, education level, obesity and screening band.
WITH country_dim AS (
    SELECT DISTINCT country AS country_name, region, hdi_category,
           urbanization_rate, gdp_per_capita
    FROM indicator_rows
),
fact AS (
    SELECT c.region, s.education_level,
           CASE WHEN s.obesity_rate > 25 THEN 'Alta' WHEN s.obesity_rate > 15 THEN 'Media' ELSE 'Baja' END AS obesity_category,
           CASE WHEN s.screening_rate > 60 THEN 'Alta' WHEN s.screening_rate > 30 THEN 'Media' ELSE 'Baja' END AS screening_category,
           s.breast_cancer_cases, s.breast_cancer_deaths, s.survival_rate, s.mortality_rate
    FROM indicator_rows s
    JOIN country_dim c ON s.country = c.country_name
    WHERE s.median_age IS NOT NULL AND s.education_level IS NOT NULL
      AND s.obesity_rate IS NOT NULL AND s.smoking_rate IS NOT NULL
      AND s.alcohol_consumption IS NOT NULL AND s.physical_activity_rate IS NOT NULL
      AND s.family_history_rate IS NOT NULL AND s.breastfeeding_rate IS NOT NULL
      AND s.healthcare_expenditure IS NOT NULL AND s.screening_rate IS NOT NULL
      AND s.access_to_care IS NOT NULL
)
SELECT region, education_level, obesity_category, screening_category, COUNT(*) AS facts,
       CAST(SUM(breast_cancer_cases) AS BIGINT) AS total_cases,
       CAST(SUM(breast_cancer_deaths) AS BIGINT) AS total_deaths,
       CAST(SIGN(SUM(survival_rate)) * CAST((2 * CAST(ABS(SUM(survival_rate)) * 100 AS HUGEINT) + COUNT(survival_rate))
            // NULLIF(2 * COUNT(survival_rate), 0) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS avg_survival_rate,
       CAST(SIGN(SUM(mortality_rate)) * CAST((2 * CAST(ABS(SUM(mortality_rate)) * 100 AS HUGEINT) + COUNT(mortality_rate))
            // NULLIF(2 * COUNT(mortality_rate), 0) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS avg_mortality_rate
FROM fact
GROUP BY ALL
