-- Mean and count of the ratings per release year, from per-movie sums so that every rating weighs the same.
WITH per_movie AS (
  SELECT movie_id, sum(rating) AS rating_sum, count(*) AS ratings
  FROM ratings
  GROUP BY movie_id
)
SELECT release_year, round(round(sum(rating_sum) / sum(ratings), 12), 3) AS avg_rating, sum(ratings) AS rating_count
FROM per_movie JOIN movies USING (movie_id)
WHERE release_year IS NOT NULL
GROUP BY release_year
ORDER BY release_year
