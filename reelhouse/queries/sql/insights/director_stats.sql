WITH names AS (
  SELECT DISTINCT movie_id, regexp_replace(part, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS name
  FROM (SELECT movie_id, unnest(string_split(omdb_director, ',')) AS part FROM stored_movies)
  WHERE name <> ''
)
SELECT coalesce(name, '(Unknown)') AS director, count(*) AS movie_count, sum(rating_count)::BIGINT AS rating_count,
       sum(rating_sum) / sum(rating_count) AS avg_rating, sum(omdb_box_office)::DECIMAL(38, 0) AS total_box_office
FROM movie_totals LEFT JOIN names USING (movie_id)
GROUP BY ALL
