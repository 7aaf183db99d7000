-- Files delivered more than once; identical when every delivery has the same (line_no, line) set.
WITH deliveries AS (
    SELECT file_name, received_at, list(struct_pack(n := line_no, l := line) ORDER BY line_no, line) AS content
    FROM indicator_lines GROUP BY file_name, received_at
)
SELECT file_name, CAST(COUNT(*) AS BIGINT) AS deliveries,
       MIN(received_at) AT TIME ZONE 'UTC' AS first_received_at,
       MAX(received_at) AT TIME ZONE 'UTC' AS last_received_at, COUNT(DISTINCT content) = 1 AS identical
FROM deliveries
GROUP BY file_name
HAVING COUNT(*) > 1
