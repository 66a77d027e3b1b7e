WITH gone_movies AS (SELECT movie_id FROM stored_movies SEMI JOIN delete_requests USING (movie_id)),
     gone_genres AS (SELECT genre_id FROM stored_genres SEMI JOIN delete_requests USING (genre_id)),
     gone_users AS (SELECT user_id FROM stored_users SEMI JOIN delete_requests USING (user_id))
SELECT 'movies' AS table_name, movie_id, NULL::BIGINT AS genre_id, NULL::BIGINT AS user_id FROM gone_movies
UNION ALL SELECT 'genres', NULL, genre_id, NULL FROM gone_genres
UNION ALL SELECT 'users', NULL, NULL, user_id FROM gone_users
UNION ALL
SELECT DISTINCT 'movie_genres', movie_id, genre_id, NULL
FROM stored_movie_genres
WHERE movie_id IN (FROM gone_movies) OR genre_id IN (FROM gone_genres)
UNION ALL
SELECT 'ratings', movie_id, NULL, user_id
FROM stored_ratings
WHERE movie_id IN (FROM gone_movies) OR user_id IN (FROM gone_users)
