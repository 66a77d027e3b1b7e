SELECT src_order, user_id, movie_id,
       if(arrived_at <= received_at + INTERVAL 30 DAY, 'released', 'orphan') AS outcome,
       if(outcome = 'released', (epoch_us(arrived_at) - epoch_us(received_at)) // 1000000, NULL) AS wait_seconds
FROM raw_ratings
LEFT JOIN (SELECT movie_id, min(received_at) AS arrived_at FROM raw_movies WHERE title <> '' GROUP BY ALL)
  USING (movie_id)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND (arrived_at IS NULL OR arrived_at > received_at)
