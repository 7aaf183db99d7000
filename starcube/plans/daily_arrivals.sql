-- Deliveries, records and late records per UTC day of arrival (timestamps as UTC wall clock).
SELECT date_trunc('day', received_at AT TIME ZONE 'UTC') AS day_start,
       CAST(COUNT(DISTINCT (file_name, received_at)) AS BIGINT) AS deliveries,
       CAST(COUNT(*) FILTER (WHERE line_no <> 1 AND line <> '') AS BIGINT) AS records,
       CAST(COUNT(*) FILTER (WHERE line_no <> 1 AND line <> ''
            AND epoch_us(received_at) - epoch_us(extracted_at) > 2592000000000) AS BIGINT) AS late_records
FROM indicator_lines
GROUP BY date_trunc('day', received_at AT TIME ZONE 'UTC')
