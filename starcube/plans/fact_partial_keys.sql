-- Partial-key fact rows: first row per country, m health-factor and n healthcare matches.
WITH country_dim AS (
    SELECT country AS country_name, region, hdi_category, urbanization_rate, gdp_per_capita
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY source_row) AS rn
          FROM indicator_rows WHERE country IS NOT NULL)
    WHERE rn = 1
),
factors AS (
    SELECT DISTINCT obesity_rate, smoking_rate, alcohol_consumption, physical_activity_rate,
           family_history_rate, breastfeeding_rate
    FROM indicator_rows
),
care AS (
    SELECT DISTINCT healthcare_expenditure, screening_rate, access_to_care FROM indicator_rows
)
SELECT s.source_row, c.country_name, c.region, c.hdi_category, c.urbanization_rate, c.gdp_per_capita,
       2023 AS year, s.population, s.women_population, s.breast_cancer_cases, s.breast_cancer_deaths,
       s.cases_per_100k, s.deaths_per_100k, s.mortality_rate, s.average_diagnosis_age, s.survival_rate
FROM indicator_rows s
JOIN country_dim c ON s.country = c.country_name
JOIN factors f ON s.obesity_rate = f.obesity_rate AND s.smoking_rate = f.smoking_rate
JOIN care h ON s.healthcare_expenditure = h.healthcare_expenditure AND s.screening_rate = h.screening_rate
WHERE s.median_age IS NOT NULL AND s.education_level IS NOT NULL
