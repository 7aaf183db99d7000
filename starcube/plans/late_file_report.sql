-- Deliveries received more than 30 days (2,592,000 s) after extraction.
SELECT file_name, received_at AT TIME ZONE 'UTC' AS received_at, extracted_at AT TIME ZONE 'UTC' AS extracted_at,
       CAST(floor((epoch_us(received_at) - epoch_us(extracted_at)) / 86400000000) AS INTEGER) AS late_days,
       CAST(records AS BIGINT) AS records
FROM (SELECT file_name, received_at, MIN(extracted_at) AS extracted_at,
             COUNT(*) FILTER (WHERE line_no <> 1 AND line <> '') AS records
      FROM indicator_lines GROUP BY file_name, received_at)
WHERE epoch_us(received_at) - epoch_us(extracted_at) > 2592000000000
