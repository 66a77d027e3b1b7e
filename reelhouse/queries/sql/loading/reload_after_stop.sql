WITH loaded AS (
  SELECT 'movies' AS table_name, count(*) AS rows_after FROM load_movies
  UNION ALL SELECT 'genres', count(*) FROM load_genres
  UNION ALL SELECT 'movie_genres', count(*) FROM load_movie_genres
  UNION ALL SELECT 'users', count(*) FROM load_users
  UNION ALL SELECT 'ratings', count(*) FROM load_ratings
)
SELECT table_name, row_count AS rows_before, row_count AS rows_while_stopped, rows_after
FROM write_tables JOIN loaded USING (table_name)
