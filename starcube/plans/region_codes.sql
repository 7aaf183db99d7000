-- Exact-match numeric region codes; anything else, NULL included, is 0.
SELECT source_row, region,
       CAST(CASE region WHEN 'NORTH AMERICA' THEN 1 WHEN 'EUROPE' THEN 2 WHEN 'ASIA' THEN 3
            WHEN 'SOUTH AMERICA' THEN 4 WHEN 'AFRICA' THEN 5 WHEN 'OCEANIA' THEN 6 ELSE 0 END AS INTEGER)
           AS region_code
FROM indicator_rows
