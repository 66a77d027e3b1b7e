WITH gaps AS (
  SELECT 'raw_movies' AS table_name, 'null_movie_id' AS violation FROM raw_movies WHERE movie_id IS NULL
  UNION ALL SELECT 'raw_movies', 'null_title' FROM raw_movies WHERE coalesce(title, '') = ''
  UNION ALL SELECT 'raw_ratings', 'null_user_id' FROM raw_ratings WHERE user_id IS NULL
  UNION ALL SELECT 'raw_ratings', 'null_movie_id' FROM raw_ratings WHERE movie_id IS NULL
  UNION ALL SELECT 'raw_ratings', 'null_rating' FROM raw_ratings WHERE rating IS NULL OR isnan(rating)
)
SELECT table_name, violation, NULL::BIGINT AS user_id, NULL::BIGINT AS movie_id, count(*) AS row_count
FROM gaps
GROUP BY table_name, violation
UNION ALL
SELECT 'raw_movies', 'duplicate_key', NULL, movie_id, count(*)
FROM raw_movies
GROUP BY movie_id
HAVING count(movie_id) > 1
UNION ALL
SELECT 'raw_ratings', 'duplicate_key', user_id, movie_id, count(*)
FROM raw_ratings
GROUP BY user_id, movie_id
HAVING count(user_id) > 1 AND count(movie_id) > 1
