WITH rated AS (
  SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS size FROM stored_ratings QUALIFY size >= 10
)
SELECT a.user_id, b.user_id AS other_id, count(*) AS common_movies, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM rated a JOIN rated b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
