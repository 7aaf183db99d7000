-- Partial-key overview by region, by HDI, by both and overall.
WITH country_dim AS (
    SELECT country AS country_name, region, hdi_category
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
    SELECT c.region, c.hdi_category, s.mortality_rate
    FROM indicator_rows s
    JOIN country_dim c ON s.country = c.country_name
    JOIN factors f ON s.obesity_rate = f.obesity_rate AND s.smoking_rate = f.smoking_rate
    JOIN care h ON s.healthcare_expenditure = h.healthcare_expenditure AND s.screening_rate = h.screening_rate
    WHERE s.median_age IS NOT NULL AND s.education_level IS NOT NULL
)
SELECT region, hdi_category,
       CAST(COUNT(*) AS BIGINT) AS countries,
       CAST(SUM(mortality_rate) AS DOUBLE) / NULLIF(COUNT(mortality_rate), 0) AS avg_mortality
FROM fact
GROUP BY GROUPING SETS ((region), (hdi_category), (region, hdi_category), ())
