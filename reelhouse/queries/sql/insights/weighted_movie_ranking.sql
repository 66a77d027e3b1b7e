SELECT *, row_number() OVER (ORDER BY round(score, 6) DESC, rating_count DESC, movie_id) AS place
FROM (
  SELECT movie_id, rating_count,
         (coalesce(rating_sum, 0) + 10 * (SELECT avg(rating) FROM movie_ratings)) / (rating_count + 10) AS score
  FROM movie_totals
)
WHERE score IS NOT NULL
