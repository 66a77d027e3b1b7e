WITH busy_days AS (
  SELECT movie_id, rated_on, count(*) AS rating_count, avg(rating) AS avg_rating
  FROM dated_ratings
  WHERE rated_on IS NOT NULL
  GROUP BY ALL
  HAVING count(*) >= 10
)
SELECT busy.*, count(earlier.rating) AS prior_count, avg(earlier.rating) AS prior_avg
FROM busy_days busy
LEFT JOIN dated_ratings earlier
  ON earlier.movie_id = busy.movie_id AND busy.rated_on - earlier.rated_on BETWEEN 1 AND 28
GROUP BY busy.movie_id, busy.rated_on, rating_count, avg_rating
HAVING 28 * rating_count >= 10 * prior_count
