-- Partial-key cube over the two-level obesity and smoking flags.
WITH country_dim AS (
    SELECT country AS country_name
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY source_row) AS rn
          FROM indicator_rows WHERE country IS NOT NULL)
    WHERE rn = 1
),
factors AS (
    SELECT DISTINCT obesity_rate, smoking_rate, alcohol_consumption, physical_activity_rate,
           family_history_rate, breastfeeding_rate
    FROM indicator_rows
),
care AS (
    SELECT DISTINCT healthcare_expenditure, screening_rate, access_to_care FROM indicator_rows
),
fact AS (
    SELECT CASE WHEN f.obesity_rate > 25 THEN 'Alta' ELSE 'Normal' END AS obesidad,
           CASE WHEN f.smoking_rate > 30 THEN 'Alta' ELSE 'Normal' END AS tabaquismo,
           s.cases_per_100k, s.mortality_rate
    FROM indicator_rows s
    JOIN country_dim c ON s.country = c.country_name
    JOIN factors f ON s.obesity_rate = f.obesity_rate AND s.smoking_rate = f.smoking_rate
    JOIN care h ON s.healthcare_expenditure = h.healthcare_expenditure AND s.screening_rate = h.screening_rate
    WHERE s.median_age IS NOT NULL AND s.education_level IS NOT NULL
)
SELECT obesidad, tabaquismo,
       CAST(SUM(cases_per_100k) AS DOUBLE) / NULLIF(COUNT(cases_per_100k), 0) AS incidencia,
       CAST(SUM(mortality_rate) AS DOUBLE) / NULLIF(COUNT(mortality_rate), 0) AS mortalidad
FROM fact
GROUP BY CUBE (obesidad, tabaquismo)
