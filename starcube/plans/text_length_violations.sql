-- Text values longer than the declared lengths (characters).
SELECT source_row, column_name, CAST(len AS INTEGER) AS length
FROM (
    SELECT source_row, 'country' AS column_name, length(country) AS len FROM indicator_rows WHERE length(country) > 100
    UNION ALL
    SELECT source_row, 'region', length(region) FROM indicator_rows WHERE length(region) > 50
    UNION ALL
    SELECT source_row, 'hdi_category', length(hdi_category) FROM indicator_rows WHERE length(hdi_category) > 20
    UNION ALL
    SELECT source_row, 'education_level', length(education_level) FROM indicator_rows
    WHERE length(education_level) > 20
)
