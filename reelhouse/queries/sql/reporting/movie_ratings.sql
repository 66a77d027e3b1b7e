SELECT movie_id, user_id, rating, rated_at, title, release_year FROM stored_ratings JOIN stored_movies USING (movie_id)
