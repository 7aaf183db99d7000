-- Source rows multiplied by the partial-key lookups.
WITH factors AS (
    SELECT obesity_rate, smoking_rate, COUNT(*) AS factor_matches
    FROM (SELECT DISTINCT obesity_rate, smoking_rate, alcohol_consumption, physical_activity_rate,
                 family_history_rate, breastfeeding_rate FROM indicator_rows)
    GROUP BY obesity_rate, smoking_rate
),
care AS (
    SELECT healthcare_expenditure, screening_rate, COUNT(*) AS healthcare_matches
    FROM (SELECT DISTINCT healthcare_expenditure, screening_rate, access_to_care FROM indicator_rows)
    GROUP BY healthcare_expenditure, screening_rate
)
SELECT s.source_row, CAST(f.factor_matches AS BIGINT) AS factor_matches,
       CAST(h.healthcare_matches AS BIGINT) AS healthcare_matches,
       CAST(f.factor_matches * h.healthcare_matches AS BIGINT) AS fact_rows
FROM indicator_rows s
JOIN factors f ON s.obesity_rate = f.obesity_rate AND s.smoking_rate = f.smoking_rate
JOIN care h ON s.healthcare_expenditure = h.healthcare_expenditure AND s.screening_rate = h.screening_rate
WHERE s.country IS NOT NULL AND s.median_age IS NOT NULL AND s.education_level IS NOT NULL
  AND f.factor_matches * h.healthcare_matches > 1
