SELECT movie_id, user_id, rating, rated_at, genre_id, name AS genre
FROM stored_ratings JOIN stored_movie_genres USING (movie_id) JOIN stored_genres USING (genre_id)
