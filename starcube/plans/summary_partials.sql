-- Full-key fact statistics per country, region, HDI category, education level and band.
WITH country_dim AS (
    SELECT DISTINCT country AS country_name, region, hdi_category,
           urbanization_rate, gdp_per_capita
    FROM indicator_rows
),
fact AS (
    SELECT c.country_name, c.region, c.hdi_category, s.education_level,
           CASE WHEN s.obesity_rate > 25 THEN 'Alta' WHEN s.obesity_rate > 15 THEN 'Media' ELSE 'Baja' END AS obesity_category,
           CASE WHEN s.smoking_rate > 30 THEN 'Alta' WHEN s.smoking_rate > 20 THEN 'Media' ELSE 'Baja' END AS smoking_category,
           CASE WHEN s.screening_rate > 60 THEN 'Alta' WHEN s.screening_rate > 30 THEN 'Media' ELSE 'Baja' END AS screening_category,
           CASE WHEN s.healthcare_expenditure > 5000 THEN 'Alto' WHEN s.healthcare_expenditure > 2000 THEN 'Medio' ELSE 'Bajo' END AS expenditure_category,
           CASE WHEN s.average_diagnosis_age < 50 THEN 'Temprana' WHEN s.average_diagnosis_age < 60 THEN 'Media'
                ELSE 'Tardía' END AS diagnosis_age_category,
           s.breast_cancer_cases, s.breast_cancer_deaths, s.mortality_rate, s.survival_rate, s.cases_per_100k
    FROM indicator_rows s
    JOIN country_dim c ON s.country = c.country_name
    WHERE s.median_age IS NOT NULL AND s.education_level IS NOT NULL
      AND s.obesity_rate IS NOT NULL AND s.smoking_rate IS NOT NULL
      AND s.alcohol_consumption IS NOT NULL AND s.physical_activity_rate IS NOT NULL
      AND s.family_history_rate IS NOT NULL AND s.breastfeeding_rate IS NOT NULL
      AND s.healthcare_expenditure IS NOT NULL AND s.screening_rate IS NOT NULL
      AND s.access_to_care IS NOT NULL
)
SELECT country_name, region, hdi_category, education_level, obesity_category, smoking_category,
       screening_category, expenditure_category, diagnosis_age_category, COUNT(*) AS facts,
       CAST(SUM(breast_cancer_cases) AS BIGINT) AS total_cases,
       CAST(SUM(breast_cancer_deaths) AS BIGINT) AS total_deaths,
       CAST(SUM(mortality_rate) AS DECIMAL(25, 2)) AS mortality_sum, COUNT(mortality_rate) AS mortality_count,
       CAST(SUM(survival_rate) AS DECIMAL(25, 2)) AS survival_sum, COUNT(survival_rate) AS survival_count,
       CAST(SUM(cases_per_100k) AS DECIMAL(25, 2)) AS incidence_sum, COUNT(cases_per_100k) AS incidence_count
FROM fact
GROUP BY ALL
