SELECT movie_id, genre_id FROM extend_movie_genres
