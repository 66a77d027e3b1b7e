SELECT src_order, movie_id, canonical_id, NOT survives AS is_duplicate FROM valid_movies
