-- The data lines of both CSV deliveries, split into cells beside the cells of their file's header.
WITH lines AS (
  SELECT 'movies' AS source, * FROM movie_csv_lines UNION ALL SELECT 'ratings', * FROM rating_csv_lines
), split AS (
  SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*)?,)*') AS closed,
         [nullif(if(cell LIKE '"%', replace(regexp_replace(cell, '^"(([^"]|"")*)"', '\1'), '""', '"'), cell), '')
          FOR cell IN regexp_extract_all(line_text || ',', '("([^"]|"")*"[^,]*|[^,]*),', 1)] AS cells
  FROM lines
), headed AS (
  SELECT *, first_value(cells) OVER in_file AS header, row_number() OVER in_file AS place
  FROM split
  WINDOW in_file AS (PARTITION BY source, file_name ORDER BY line_no)
)
SELECT source, row_number() OVER (PARTITION BY source ORDER BY file_name, line_no) AS src_order, file_name, place,
       line_text, header, NOT closed OR len(cells) > len(header) AS malformed,
       if(malformed, NULL, cells) AS texts,
       [regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR cell IN texts] AS trimmed
FROM headed
WHERE place > 1 AND NOT regexp_full_match(line_text, '[\s\v\x85\pZ]*')
