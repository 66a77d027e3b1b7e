SELECT 'movies' AS table_name, count(*) AS row_count FROM stored_movies
UNION ALL SELECT 'genres', count(*) FROM stored_genres
UNION ALL SELECT 'movie_genres', count(*) FROM stored_movie_genres
UNION ALL SELECT 'users', count(*) FROM stored_users
UNION ALL SELECT 'ratings', count(*) FROM stored_ratings
