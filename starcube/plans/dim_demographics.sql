-- Distinct (median_age, education_level) pairs numbered in attribute order (NULLs last).
SELECT CAST(ROW_NUMBER() OVER (ORDER BY median_age ASC NULLS LAST, education_level ASC NULLS LAST) AS BIGINT)
           AS demo_id,
       median_age, education_level
FROM (SELECT DISTINCT median_age, education_level FROM indicator_rows)
