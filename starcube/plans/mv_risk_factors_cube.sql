-- Full-key cube over region, education level, obesity band and smoking band.
-- Means are exact: sign * ((2 * |100 * sum| + n) // (2 * n)) / 100.
WITH country_dim AS (
    SELECT DISTINCT country AS country_name, region, hdi_category,
           urbanization_rate, gdp_per_capita
    FROM indicator_rows
),
fact AS (
    SELECT c.region, s.education_level,
           CASE WHEN s.obesity_rate > 25 THEN 'Alta' WHEN s.obesity_rate > 15 THEN 'Media' ELSE 'Baja' END
               AS obesity_category,
           CASE WHEN s.smoking_rate > 30 THEN 'Alta' WHEN s.smoking_rate > 20 THEN 'Media' ELSE 'Baja' END
               AS smoking_category,
           s.cases_per_100k, s.mortality_rate
    FROM indicator_rows s
    JOIN country_dim c ON s.country = c.country_name
    WHERE s.median_age IS NOT NULL AND s.education_level IS NOT NULL
      AND s.obesity_rate IS NOT NULL AND s.smoking_rate IS NOT NULL
      AND s.alcohol_consumption IS NOT NULL AND s.physical_activity_rate IS NOT NULL
      AND s.family_history_rate IS NOT NULL AND s.breastfeeding_rate IS NOT NULL
      AND s.healthcare_expenditure IS NOT NULL AND s.screening_rate IS NOT NULL
      AND s.access_to_care IS NOT NULL
)
SELECT region, education_level, obesity_category, smoking_category,
       CAST(COUNT(*) AS BIGINT) AS countries,
       CAST(SIGN(SUM(cases_per_100k)) * CAST((2 * CAST(ABS(SUM(cases_per_100k)) * 100 AS HUGEINT) + COUNT(cases_per_100k))
            // NULLIF(2 * COUNT(cases_per_100k), 0) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS avg_incidence,
       CAST(SIGN(SUM(mortality_rate)) * CAST((2 * CAST(ABS(SUM(mortality_rate)) * 100 AS HUGEINT) + COUNT(mortality_rate))
            // NULLIF(2 * COUNT(mortality_rate), 0) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS avg_mortality
FROM fact
GROUP BY CUBE (region, education_level, obesity_category, smoking_category)
