WITH counted AS (
  SELECT movie_id, user_id, rating, genre FROM genre_ratings
  UNION ALL
  SELECT movie_id, user_id, rating, NULL FROM stored_ratings
)
SELECT genre, decade, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count,
       count(DISTINCT user_id) AS user_count, avg(rating) AS avg_rating
FROM counted JOIN (SELECT movie_id, coalesce(decade, '(Unknown)') AS decade FROM stored_movies) USING (movie_id)
GROUP BY GROUPING SETS ((genre, decade), (genre))
