SELECT movie_id, coalesce(omdb_director, '(Unknown)') AS director FROM stored_movies
