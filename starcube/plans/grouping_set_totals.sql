-- Per grouping set of the full-key risk cube: groups and the sum of fact counts.
WITH country_dim AS (
    SELECT DISTINCT country AS country_name, region, hdi_category,
           urbanization_rate, gdp_per_capita
    FROM indicator_rows
),
fact AS (
    SELECT c.region, s.education_level,
           CASE WHEN s.obesity_rate > 25 THEN 'Alta' WHEN s.obesity_rate > 15 THEN 'Media' ELSE 'Baja' END
               AS obesity_category,
           CASE WHEN s.smoking_rate > 30 THEN 'Alta' WHEN s.smoking_rate > 20 THEN 'Media' ELSE 'Baja' END
               AS smoking_category
    FROM indicator_rows s
    JOIN country_dim c ON s.country = c.country_name
    WHERE s.median_age IS NOT NULL AND s.education_level IS NOT NULL
      AND s.obesity_rate IS NOT NULL AND s.smoking_rate IS NOT NULL
      AND s.alcohol_consumption IS NOT NULL AND s.physical_activity_rate IS NOT NULL
      AND s.family_history_rate IS NOT NULL AND s.breastfeeding_rate IS NOT NULL
      AND s.healthcare_expenditure IS NOT NULL AND s.screening_rate IS NOT NULL
      AND s.access_to_care IS NOT NULL
),
cube AS (
    SELECT GROUPING_ID(region, education_level, obesity_category, smoking_category) AS grouping_id,
           COUNT(*) AS countries
    FROM fact
    GROUP BY CUBE (region, education_level, obesity_category, smoking_category)
)
SELECT CAST(grouping_id AS INTEGER) AS grouping_id, CAST(COUNT(*) AS BIGINT) AS groups,
       CAST(SUM(countries) AS BIGINT) AS countries_total
FROM cube
GROUP BY grouping_id
