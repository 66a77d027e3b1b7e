WITH actions AS (
  SELECT 'movies' AS table_name, action FROM upsert_movies
  UNION ALL SELECT 'genres', if(is_new, 'inserted', 'kept') FROM extend_genres
  UNION ALL SELECT 'movie_genres', if(is_new, 'inserted', 'kept') FROM extend_movie_genres
  UNION ALL SELECT 'users', if(is_new, 'inserted', 'kept') FROM extend_users
  UNION ALL SELECT 'ratings', action FROM upsert_ratings
)
SELECT table_name, count(*) FILTER (action <> 'inserted') AS rows_before,
       count(*) FILTER (action = 'inserted') AS inserted,
       count(*) FILTER (action = 'updated') AS updated, count(action) AS rows_after
FROM write_tables LEFT JOIN actions USING (table_name)
GROUP BY ALL
