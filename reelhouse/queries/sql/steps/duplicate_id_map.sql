SELECT movie_id, arg_max(canonical_id, src_order) AS canonical_id, count(*) AS lost_rows
FROM valid_movies
WHERE NOT survives
GROUP BY movie_id
