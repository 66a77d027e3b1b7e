SELECT src_order, movie_id, title, release_year, genres FROM valid_movies WHERE survives
