WITH accepted AS (
  SELECT * FROM raw_ratings SEMI JOIN valid_movies USING (movie_id) WHERE user_id IS NOT NULL AND NOT isnan(rating)
), findings AS (
  SELECT *, 'off_scale' AS finding FROM accepted WHERE rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
  UNION ALL
  SELECT *, 'time_not_after_1970' FROM accepted WHERE epoch_seconds <= 0
  UNION ALL
  SELECT *,
         if(epoch_seconds BETWEEN 9223372037 AND epoch_ms(received_at), 'time_in_milliseconds', 'time_after_delivery')
  FROM accepted
  WHERE epoch_seconds > greatest(epoch(received_at), 0)
)
SELECT * EXCLUDE (received_at) FROM findings
