-- The regional star's rows, or nothing when a required column holds NULL or NaN anywhere.
SELECT ROW_ID, CAST(ACCESS_TO_CARE AS DOUBLE) AS ACCESS_TO_CARE, EDUCATION_LEVEL,
       CASE REGION WHEN 'NORTH AMERICA' THEN '1' WHEN 'EUROPE' THEN '2' WHEN 'ASIA' THEN '3'
            WHEN 'SOUTH AMERICA' THEN '4' WHEN 'AFRICA' THEN '5' WHEN 'OCEANIA' THEN '6' ELSE '0' END AS REGION,
       CAST(URBANIZATION_RATE AS DOUBLE) AS URBANIZATION_RATE, CAST(GDP_PER_CAPITA AS DOUBLE) AS GDP_PER_CAPITA,
       CAST(HEALTHCARE_EXPENDITURE AS DOUBLE) AS HEALTHCARE_EXPENDITURE,
       CAST(SURVIVAL_RATE AS DOUBLE) AS SURVIVAL_RATE,
       CAST(BREAST_CANCER_CASES AS INTEGER) AS BREAST_CANCER_CASES,
       CAST(BREAST_CANCER_DEATHS AS INTEGER) AS BREAST_CANCER_DEATHS
FROM regional_extract
WHERE NOT EXISTS (
    SELECT 1 FROM regional_extract
    WHERE ACCESS_TO_CARE IS NULL OR isnan(ACCESS_TO_CARE) OR EDUCATION_LEVEL IS NULL OR REGION IS NULL
       OR URBANIZATION_RATE IS NULL OR isnan(URBANIZATION_RATE) OR GDP_PER_CAPITA IS NULL
       OR isnan(GDP_PER_CAPITA) OR HEALTHCARE_EXPENDITURE IS NULL OR isnan(HEALTHCARE_EXPENDITURE)
       OR SURVIVAL_RATE IS NULL OR isnan(SURVIVAL_RATE) OR BREAST_CANCER_CASES IS NULL
       OR BREAST_CANCER_DEATHS IS NULL)
