-- The indexed region export as read back: NaN and NULL both come back as NULL.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ROW_ID) - 1 AS BIGINT) AS row_index,
       CAST(CASE REGION WHEN 'NORTH AMERICA' THEN 1 WHEN 'EUROPE' THEN 2 WHEN 'ASIA' THEN 3
            WHEN 'SOUTH AMERICA' THEN 4 WHEN 'AFRICA' THEN 5 WHEN 'OCEANIA' THEN 6 ELSE 0 END AS INTEGER) AS REGION,
       CASE WHEN isnan(URBANIZATION_RATE) THEN NULL ELSE CAST(URBANIZATION_RATE AS DOUBLE) END AS URBANIZATION_RATE,
       CASE WHEN isnan(GDP_PER_CAPITA) THEN NULL ELSE CAST(GDP_PER_CAPITA AS DOUBLE) END AS GDP_PER_CAPITA
FROM regional_extract
