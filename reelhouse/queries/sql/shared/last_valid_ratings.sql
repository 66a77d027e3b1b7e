-- The last complete row per user and redirected movie, whether or not the movie is known.
SELECT moved.user_id, moved.movie_id, rating, rated_at
FROM remap_rating_ids moved JOIN project_ratings USING (src_order)
WHERE moved.user_id IS NOT NULL AND NOT isnan(rating)
QUALIFY row_number() OVER (PARTITION BY moved.user_id, moved.movie_id ORDER BY src_order DESC) = 1
