SELECT src_order, moved.user_id, moved.movie_id, rating, epoch_seconds
FROM remap_rating_ids moved JOIN raw_ratings USING (src_order)
WHERE moved.movie_id IN (SELECT movie_id FROM dedup_movies)
