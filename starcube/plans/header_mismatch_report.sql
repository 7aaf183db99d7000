-- Deliveries whose header, trimmed and lower-cased, is not the source column list.
SELECT file_name, received_at AT TIME ZONE 'UTC' AS received_at, line AS header
FROM indicator_lines
WHERE line_no = 1
  AND lower(trim(line)) <> 'country,region,hdi_category,population,screening_rate,median_age,urbanization_rate,healthcare_expenditure,gdp_per_capita,obesity_rate,smoking_rate,alcohol_consumption,physical_activity_rate,family_history_rate,breastfeeding_rate,average_diagnosis_age,survival_rate,access_to_care,education_level,women_population,breast_cancer_cases,breast_cancer_deaths,cases_per_100k,deaths_per_100k,mortality_rate'
