WITH dangling AS (
  SELECT 'movie_genres' AS table_name, 'movie_id' AS column_name, movie_id AS missing_id
  FROM stored_movie_genres ANTI JOIN stored_movies USING (movie_id)
  UNION ALL SELECT 'movie_genres', 'genre_id', genre_id
  FROM stored_movie_genres ANTI JOIN stored_genres USING (genre_id)
  UNION ALL SELECT 'ratings', 'movie_id', movie_id FROM stored_ratings ANTI JOIN stored_movies USING (movie_id)
  UNION ALL SELECT 'ratings', 'user_id', user_id FROM stored_ratings ANTI JOIN stored_users USING (user_id)
)
SELECT *, count(*) AS row_count FROM dangling GROUP BY ALL
