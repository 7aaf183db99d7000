-- Distinct (region code text, urbanization, GDP) tuples numbered in attribute order (NULLs last).
SELECT CAST(ROW_NUMBER() OVER (ORDER BY REGION ASC NULLS LAST, URBANIZATION_RATE ASC NULLS LAST,
           GDP_PER_CAPITA ASC NULLS LAST) AS BIGINT) AS id,
       REGION, URBANIZATION_RATE, GDP_PER_CAPITA
FROM (SELECT DISTINCT
             CASE REGION WHEN 'NORTH AMERICA' THEN '1' WHEN 'EUROPE' THEN '2' WHEN 'ASIA' THEN '3'
                  WHEN 'SOUTH AMERICA' THEN '4' WHEN 'AFRICA' THEN '5' WHEN 'OCEANIA' THEN '6' ELSE '0' END
                 AS REGION,
             CAST(URBANIZATION_RATE AS DOUBLE) AS URBANIZATION_RATE,
             CAST(GDP_PER_CAPITA AS DOUBLE) AS GDP_PER_CAPITA
      FROM regional_extract)
