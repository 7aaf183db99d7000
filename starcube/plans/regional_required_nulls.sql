-- NULL (or NaN in a DOUBLE column) among the nine required columns of the regional star.
SELECT ROW_ID, 'ACCESS_TO_CARE' AS column_name FROM regional_extract WHERE ACCESS_TO_CARE IS NULL OR isnan(ACCESS_TO_CARE)
UNION ALL SELECT ROW_ID, 'EDUCATION_LEVEL' FROM regional_extract WHERE EDUCATION_LEVEL IS NULL
UNION ALL SELECT ROW_ID, 'REGION' FROM regional_extract WHERE REGION IS NULL
UNION ALL SELECT ROW_ID, 'URBANIZATION_RATE' FROM regional_extract
    WHERE URBANIZATION_RATE IS NULL OR isnan(URBANIZATION_RATE)
UNION ALL SELECT ROW_ID, 'GDP_PER_CAPITA' FROM regional_extract WHERE GDP_PER_CAPITA IS NULL OR isnan(GDP_PER_CAPITA)
UNION ALL SELECT ROW_ID, 'HEALTHCARE_EXPENDITURE' FROM regional_extract
    WHERE HEALTHCARE_EXPENDITURE IS NULL OR isnan(HEALTHCARE_EXPENDITURE)
UNION ALL SELECT ROW_ID, 'SURVIVAL_RATE' FROM regional_extract WHERE SURVIVAL_RATE IS NULL OR isnan(SURVIVAL_RATE)
UNION ALL SELECT ROW_ID, 'BREAST_CANCER_CASES' FROM regional_extract WHERE BREAST_CANCER_CASES IS NULL
UNION ALL SELECT ROW_ID, 'BREAST_CANCER_DEATHS' FROM regional_extract WHERE BREAST_CANCER_DEATHS IS NULL
