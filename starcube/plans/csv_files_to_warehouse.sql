-- Full-key fact rows over the records whose texts fit their columns.
WITH good AS (
    SELECT * FROM indicator_rows
    WHERE COALESCE(LENGTH(country), 0) <= 100 AND COALESCE(LENGTH(region), 0) <= 50
      AND COALESCE(LENGTH(hdi_category), 0) <= 20 AND COALESCE(LENGTH(education_level), 0) <= 20
),
country_dim AS (
    SELECT DISTINCT country AS country_name, region, hdi_category,
           urbanization_rate, gdp_per_capita
    FROM good
)
SELECT c.country_name, c.region, c.hdi_category, c.urbanization_rate, c.gdp_per_capita, 2023 AS year,
       s.population, s.women_population, s.breast_cancer_cases, s.breast_cancer_deaths, s.cases_per_100k,
       s.deaths_per_100k, s.mortality_rate, s.average_diagnosis_age, s.survival_rate
FROM good s
JOIN country_dim c ON s.country = c.country_name
WHERE s.median_age IS NOT NULL AND s.education_level IS NOT NULL
  AND s.obesity_rate IS NOT NULL AND s.smoking_rate IS NOT NULL
  AND s.alcohol_consumption IS NOT NULL AND s.physical_activity_rate IS NOT NULL
  AND s.family_history_rate IS NOT NULL AND s.breastfeeding_rate IS NOT NULL
  AND s.healthcare_expenditure IS NOT NULL AND s.screening_rate IS NOT NULL
  AND s.access_to_care IS NOT NULL
