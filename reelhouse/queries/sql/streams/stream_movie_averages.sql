SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating
FROM (
  SELECT movie_id, arg_max(rating, src_order) AS rating
  FROM raw_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating)
  GROUP BY user_id, movie_id
)
GROUP BY ALL
