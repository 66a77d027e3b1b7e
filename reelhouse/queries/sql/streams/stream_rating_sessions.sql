WITH gaps AS (
  SELECT user_id, epoch_seconds,
         epoch_seconds - lag(epoch_seconds) OVER (PARTITION BY user_id ORDER BY epoch_seconds) AS gap
  FROM timely_ratings
  WHERE user_id IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY epoch_seconds) AS session_no FROM gaps
)
SELECT user_id, min(epoch_seconds) AS first_second, max(epoch_seconds) AS last_second, count(*) AS row_count
FROM numbered
GROUP BY user_id, session_no
