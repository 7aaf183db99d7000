-- Distinct (expenditure, screening, access) tuples numbered in attribute order (NULLs last).
SELECT CAST(ROW_NUMBER() OVER (ORDER BY healthcare_expenditure ASC NULLS LAST, screening_rate ASC NULLS LAST,
           access_to_care ASC NULLS LAST) AS BIGINT) AS healthcare_id,
       healthcare_expenditure, screening_rate, access_to_care
FROM (SELECT DISTINCT healthcare_expenditure, screening_rate, access_to_care FROM indicator_rows)
