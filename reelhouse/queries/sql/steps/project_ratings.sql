SELECT src_order, user_id, movie_id, rating, rated_at FROM raw_ratings JOIN epoch_to_iso USING (src_order)
