-- Full-key grouping sets over region, HDI and diagnosis-age band: singles and pairs.
WITH country_dim AS (
    SELECT DISTINCT country AS country_name, region, hdi_category,
           urbanization_rate, gdp_per_capita
    FROM indicator_rows
),
fact AS (
    SELECT c.region, c.hdi_category,
           CASE WHEN s.average_diagnosis_age < 50 THEN 'Temprana'
                WHEN s.average_diagnosis_age < 60 THEN 'Media' ELSE 'Tardía' END AS diagnosis_age_category,
           s.survival_rate, s.cases_per_100k, s.mortality_rate
    FROM indicator_rows s
    JOIN country_dim c ON s.country = c.country_name
    WHERE s.median_age IS NOT NULL AND s.education_level IS NOT NULL
      AND s.obesity_rate IS NOT NULL AND s.smoking_rate IS NOT NULL
      AND s.alcohol_consumption IS NOT NULL AND s.physical_activity_rate IS NOT NULL
      AND s.family_history_rate IS NOT NULL AND s.breastfeeding_rate IS NOT NULL
      AND s.healthcare_expenditure IS NOT NULL AND s.screening_rate IS NOT NULL
      AND s.access_to_care IS NOT NULL
)
SELECT region, hdi_category, diagnosis_age_category,
       CAST(COUNT(*) AS BIGINT) AS countries,
       CAST(SIGN(SUM(survival_rate)) * CAST((2 * CAST(ABS(SUM(survival_rate)) * 100 AS HUGEINT) + COUNT(survival_rate))
            // NULLIF(2 * COUNT(survival_rate), 0) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS avg_survival_rate,
       CAST(SIGN(SUM(cases_per_100k)) * CAST((2 * CAST(ABS(SUM(cases_per_100k)) * 100 AS HUGEINT) + COUNT(cases_per_100k))
            // NULLIF(2 * COUNT(cases_per_100k), 0) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS avg_incidence,
       CAST(SIGN(SUM(mortality_rate)) * CAST((2 * CAST(ABS(SUM(mortality_rate)) * 100 AS HUGEINT) + COUNT(mortality_rate))
            // NULLIF(2 * COUNT(mortality_rate), 0) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS avg_mortality
FROM fact
GROUP BY GROUPING SETS ((region), (hdi_category), (diagnosis_age_category),
                        (region, hdi_category), (region, diagnosis_age_category),
                        (hdi_category, diagnosis_age_category))
