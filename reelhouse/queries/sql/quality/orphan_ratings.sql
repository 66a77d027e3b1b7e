SELECT movie_id, count(*) AS rating_rows, count(DISTINCT user_id) AS user_count, min(src_order) AS first_src_order,
       movie_id IN (SELECT movie_id FROM stored_movies) AS in_store
FROM raw_ratings ANTI JOIN valid_movies USING (movie_id)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY movie_id
