-- Record lines whose CSV field count (commas outside quoted runs, plus one) is not 25.
SELECT line_id, file_name, line_no, CAST(n AS INTEGER) AS field_count
FROM (SELECT line_id, file_name, line_no,
             length(regexp_replace(line, '"([^"]|"")*"', '', 'g'))
             - length(replace(regexp_replace(line, '"([^"]|"")*"', '', 'g'), ',', '')) + 1 AS n
      FROM indicator_lines WHERE line_no <> 1 AND line <> '')
WHERE n <> 25
