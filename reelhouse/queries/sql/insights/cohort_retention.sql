WITH starts AS (
  SELECT user_id, date_trunc('month', min(rated_on)) AS cohort
  FROM dated_ratings
  WHERE rated_on IS NOT NULL
  GROUP BY ALL
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM starts GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, rated_on)::INTEGER AS months_since,
       count(DISTINCT user_id) AS active_users, cohort_size, count(DISTINCT user_id) / cohort_size AS retention
FROM dated_ratings JOIN starts USING (user_id) JOIN sizes USING (cohort)
WHERE rated_on IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
