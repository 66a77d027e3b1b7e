WITH lists AS (
  SELECT src_order, movie_id,
         list_filter(
           [regexp_replace(part, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR part IN string_split(genres, '|')],
           lambda name: lower(name) NOT IN ('', '(no genres listed)')) AS names
  FROM raw_movies
)
SELECT src_order, movie_id, CAST(generate_subscripts(names, 1) - 1 AS INTEGER) AS position, unnest(names) AS name
FROM lists
