SELECT fetched_at::DATE AS fetched_on, count(*) AS calls, count(*) FILTER (outcome = 'hit') AS hits,
       count(*) FILTER (outcome = 'miss') AS misses, count(*) FILTER (outcome = 'http_error') AS http_errors,
       count(*) FILTER (outcome = 'exception') AS exceptions, (http_errors + exceptions) / calls AS failure_share
FROM responses JOIN parse_responses USING (reply_id)
GROUP BY fetched_on
