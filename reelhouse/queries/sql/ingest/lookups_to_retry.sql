SELECT asked.*, coalesce(outcome, 'no_reply') AS last_outcome, status AS last_status
FROM lookup_requests asked
LEFT JOIN latest_replies reply
  ON reply.lookup_title = asked.lookup_title AND reply.lookup_year IS NOT DISTINCT FROM asked.lookup_year
WHERE last_outcome NOT IN ('hit', 'miss')
