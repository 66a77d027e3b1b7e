WITH cells AS (
  SELECT 'raw_movies' AS table_name, unnest(['movie_id', 'title', 'genres']) AS column_name,
         unnest([movie_id::VARCHAR, title, genres]) AS value
  FROM raw_movies
  UNION ALL
  SELECT 'raw_ratings', unnest(['user_id', 'movie_id', 'rating', 'epoch_seconds']),
         unnest([user_id::VARCHAR, movie_id::VARCHAR, if(isnan(rating), NULL, if(rating = 0, 0, rating))::VARCHAR,
                 epoch_seconds::VARCHAR])
  FROM raw_ratings
), counted AS (
  SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL
  UNION ALL SELECT 'raw_movies', unnest(['movie_id', 'title', 'genres']), NULL, 0
  UNION ALL SELECT 'raw_ratings', unnest(['user_id', 'movie_id', 'rating', 'epoch_seconds']), NULL, 0
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count, sum(n) FILTER (value IS NULL)::BIGINT AS missing_count,
       count(value) AS distinct_count, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY ALL
