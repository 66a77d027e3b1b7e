-- The five best-rated genres with at least ten ratings. Sums and counts travel through the joins, not ratings.
WITH per_movie AS (
  SELECT movie_id, sum(rating) AS rating_sum, count(*) AS rating_count
  FROM ratings
  GROUP BY movie_id
), per_genre AS (
  SELECT genre_id, sum(rating_sum) AS rating_sum, sum(rating_count) AS rating_count
  FROM per_movie JOIN movie_genres USING (movie_id)
  GROUP BY genre_id
)
SELECT name AS genre, round(round(rating_sum / rating_count, 12), 3) AS avg_rating, rating_count
FROM per_genre JOIN genres USING (genre_id)
WHERE rating_count >= 10
ORDER BY avg_rating DESC, rating_count DESC, genre
LIMIT 5
