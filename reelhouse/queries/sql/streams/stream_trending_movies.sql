SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY user_count DESC, movie_id)::INTEGER AS place,
       movie_id, user_count
FROM (
  SELECT rated_on - age::INTEGER AS window_start, movie_id, count(DISTINCT user_id) AS user_count
  FROM (SELECT *, unnest(range(7)) AS age FROM timely_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
  GROUP BY ALL
)
QUALIFY place <= 10
