-- Distinct (expenditure, survival, cases, deaths) tuples numbered in attribute order (NULLs last).
SELECT CAST(ROW_NUMBER() OVER (ORDER BY HEALTHCARE_EXPENDITURE ASC NULLS LAST, SURVIVAL_RATE ASC NULLS LAST,
           BREAST_CANCER_CASES ASC NULLS LAST, BREAST_CANCER_DEATHS ASC NULLS LAST) AS BIGINT) AS id,
       HEALTHCARE_EXPENDITURE, SURVIVAL_RATE, BREAST_CANCER_CASES, BREAST_CANCER_DEATHS
FROM (SELECT DISTINCT CAST(HEALTHCARE_EXPENDITURE AS DOUBLE) AS HEALTHCARE_EXPENDITURE,
             CAST(SURVIVAL_RATE AS DOUBLE) AS SURVIVAL_RATE,
             CAST(BREAST_CANCER_CASES AS INTEGER) AS BREAST_CANCER_CASES,
             CAST(BREAST_CANCER_DEATHS AS INTEGER) AS BREAST_CANCER_DEATHS
      FROM regional_extract)
