-- NULLs per source column and the row count.
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, CAST(row_count AS BIGINT) AS row_count
FROM (
    SELECT COUNT(*) AS row_count,
           COUNT(*) - COUNT(country) AS country, COUNT(*) - COUNT(region) AS region,
           COUNT(*) - COUNT(hdi_category) AS hdi_category, COUNT(*) - COUNT(population) AS population,
           COUNT(*) - COUNT(screening_rate) AS screening_rate, COUNT(*) - COUNT(median_age) AS median_age,
           COUNT(*) - COUNT(urbanization_rate) AS urbanization_rate,
           COUNT(*) - COUNT(healthcare_expenditure) AS healthcare_expenditure,
           COUNT(*) - COUNT(gdp_per_capita) AS gdp_per_capita, COUNT(*) - COUNT(obesity_rate) AS obesity_rate,
           COUNT(*) - COUNT(smoking_rate) AS smoking_rate,
           COUNT(*) - COUNT(alcohol_consumption) AS alcohol_consumption,
           COUNT(*) - COUNT(physical_activity_rate) AS physical_activity_rate,
           COUNT(*) - COUNT(family_history_rate) AS family_history_rate,
           COUNT(*) - COUNT(breastfeeding_rate) AS breastfeeding_rate,
           COUNT(*) - COUNT(average_diagnosis_age) AS average_diagnosis_age,
           COUNT(*) - COUNT(survival_rate) AS survival_rate, COUNT(*) - COUNT(access_to_care) AS access_to_care,
           COUNT(*) - COUNT(education_level) AS education_level,
           COUNT(*) - COUNT(women_population) AS women_population,
           COUNT(*) - COUNT(breast_cancer_cases) AS breast_cancer_cases,
           COUNT(*) - COUNT(breast_cancer_deaths) AS breast_cancer_deaths,
           COUNT(*) - COUNT(cases_per_100k) AS cases_per_100k,
           COUNT(*) - COUNT(deaths_per_100k) AS deaths_per_100k,
           COUNT(*) - COUNT(mortality_rate) AS mortality_rate
    FROM indicator_rows
) UNPIVOT (null_count FOR column_name IN (
    country, region, hdi_category, population, screening_rate, median_age, urbanization_rate,
    healthcare_expenditure, gdp_per_capita, obesity_rate, smoking_rate, alcohol_consumption,
    physical_activity_rate, family_history_rate, breastfeeding_rate, average_diagnosis_age, survival_rate,
    access_to_care, education_level, women_population, breast_cancer_cases, breast_cancer_deaths,
    cases_per_100k, deaths_per_100k, mortality_rate))
