-- Every row numbered 1..n by source_row.
SELECT source_row, CAST(ROW_NUMBER() OVER (ORDER BY source_row) AS BIGINT) AS row_number
FROM indicator_rows
