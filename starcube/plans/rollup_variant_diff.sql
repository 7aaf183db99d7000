-- Full-key and partial-key mortality rollups side by side (means rounded on both sides).
WITH a_country AS (
    SELECT DISTINCT country AS country_name, region, hdi_category, urbanization_rate, gdp_per_capita
    FROM indicator_rows
),
a_fact AS (
    SELECT c.region, c.hdi_category, s.breast_cancer_cases, s.mortality_rate
    FROM indicator_rows s
    JOIN a_country c ON s.country = c.country_name
    WHERE s.median_age IS NOT NULL AND s.education_level IS NOT NULL
      AND s.obesity_rate IS NOT NULL AND s.smoking_rate IS NOT NULL
      AND s.alcohol_consumption IS NOT NULL AND s.physical_activity_rate IS NOT NULL
      AND s.family_history_rate IS NOT NULL AND s.breastfeeding_rate IS NOT NULL
      AND s.healthcare_expenditure IS NOT NULL AND s.screening_rate IS NOT NULL
      AND s.access_to_care IS NOT NULL
),
b_country AS (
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
b_fact AS (
    SELECT c.region, c.hdi_category, s.breast_cancer_cases, s.mortality_rate
    FROM indicator_rows s
    JOIN b_country c ON s.country = c.country_name
    JOIN factors f ON s.obesity_rate = f.obesity_rate AND s.smoking_rate = f.smoking_rate
    JOIN care h ON s.healthcare_expenditure = h.healthcare_expenditure AND s.screening_rate = h.screening_rate
    WHERE s.median_age IS NOT NULL AND s.education_level IS NOT NULL
),
a AS (
    SELECT region, hdi_category, GROUPING_ID(region, hdi_category) AS grouping_id,
           COUNT(*) AS countries, SUM(breast_cancer_cases) AS total_cases,
           CAST(SIGN(SUM(mortality_rate)) * CAST((2 * CAST(ABS(SUM(mortality_rate)) * 100 AS HUGEINT) + COUNT(mortality_rate))
                // NULLIF(2 * COUNT(mortality_rate), 0) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS avg_mortality_rate
    FROM a_fact GROUP BY ROLLUP (region, hdi_category)
),
b AS (
    SELECT region, hdi_category, GROUPING_ID(region, hdi_category) AS grouping_id,
           COUNT(*) AS countries, SUM(breast_cancer_cases) AS total_cases,
           CAST(SIGN(SUM(mortality_rate)) * CAST((2 * CAST(ABS(SUM(mortality_rate)) * 100 AS HUGEINT) + COUNT(mortality_rate))
                // NULLIF(2 * COUNT(mortality_rate), 0) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS avg_mortality_rate
    FROM b_fact GROUP BY ROLLUP (region, hdi_category)
)
SELECT CASE WHEN a.countries IS NOT NULL THEN a.region ELSE b.region END AS region,
       CASE WHEN a.countries IS NOT NULL THEN a.hdi_category ELSE b.hdi_category END AS hdi_category,
       CAST(COALESCE(a.grouping_id, b.grouping_id) AS INTEGER) AS grouping_id,
       CAST(a.countries AS BIGINT) AS a_countries, CAST(b.countries AS BIGINT) AS b_countries,
       CAST(a.total_cases AS BIGINT) AS a_total_cases, CAST(b.total_cases AS BIGINT) AS b_total_cases,
       a.avg_mortality_rate AS a_avg_mortality_rate, b.avg_mortality_rate AS b_avg_mortality_rate
FROM a FULL OUTER JOIN b
  ON a.region IS NOT DISTINCT FROM b.region
 AND a.hdi_category IS NOT DISTINCT FROM b.hdi_category
 AND a.grouping_id = b.grouping_id
