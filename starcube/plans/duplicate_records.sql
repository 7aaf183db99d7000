-- Groups of rows equal in all 25 source columns (GROUP BY treats NULLs as equal).
SELECT CAST(MIN(source_row) AS BIGINT) AS first_source_row, CAST(COUNT(*) AS BIGINT) AS copies, country
FROM indicator_rows
GROUP BY country, region, hdi_category, population, screening_rate, median_age, urbanization_rate,
         healthcare_expenditure, gdp_per_capita, obesity_rate, smoking_rate, alcohol_consumption,
         physical_activity_rate, family_history_rate, breastfeeding_rate, average_diagnosis_age, survival_rate,
         access_to_care, education_level, women_population, breast_cancer_cases, breast_cancer_deaths,
         cases_per_100k, deaths_per_100k, mortality_rate
HAVING COUNT(*) > 1
