SELECT * FROM last_valid_ratings WHERE movie_id IN (SELECT movie_id FROM dedup_movies)
