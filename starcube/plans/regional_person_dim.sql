-- Distinct (ACCESS_TO_CARE, EDUCATION_LEVEL) pairs numbered in attribute order (NULLs last).
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ACCESS_TO_CARE ASC NULLS LAST, EDUCATION_LEVEL ASC NULLS LAST) AS BIGINT)
           AS id,
       ACCESS_TO_CARE, EDUCATION_LEVEL
FROM (SELECT DISTINCT CAST(ACCESS_TO_CARE AS DOUBLE) AS ACCESS_TO_CARE, EDUCATION_LEVEL FROM regional_extract)
