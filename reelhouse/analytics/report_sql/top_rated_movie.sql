-- The best-rated movie. Ratings are aggregated before the join, so titles are never shuffled with them.
WITH per_movie AS (
  SELECT movie_id, round(round(avg(rating), 12), 3) AS avg_rating, count(*) AS rating_count
  FROM ratings
  GROUP BY movie_id
)
SELECT movie_id, title, avg_rating, rating_count
FROM per_movie JOIN movies USING (movie_id)
ORDER BY avg_rating DESC, rating_count DESC, movie_id
LIMIT 1
