SELECT 'movie_genres' AS table_name, 'quarantined' AS action, movie_id, genre_id, NULL::BIGINT AS user_id
FROM stored_movie_genres
WHERE movie_id NOT IN (SELECT movie_id FROM stored_movies) OR genre_id NOT IN (SELECT genre_id FROM stored_genres)
UNION ALL
SELECT 'ratings', 'quarantined', movie_id, NULL, user_id FROM stored_ratings ANTI JOIN stored_movies USING (movie_id)
UNION ALL
SELECT DISTINCT 'users', 'added', NULL, NULL, user_id
FROM stored_ratings SEMI JOIN stored_movies USING (movie_id) ANTI JOIN stored_users USING (user_id)
