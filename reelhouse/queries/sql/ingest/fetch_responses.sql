SELECT asked.lookup_title, asked.lookup_year, status IS NULL AS failed, status,
       CASE WHEN status IS NOT NULL THEN body END AS body,
       CASE WHEN reply_id IS NULL THEN 'LookupError: the log has no reply to this request'
            WHEN status IS NULL THEN 'ConnectionError: logged call ' || reply_id || ' failed in transport' END AS error
FROM lookup_requests asked
LEFT JOIN latest_replies reply
  ON reply.lookup_title = asked.lookup_title AND reply.lookup_year IS NOT DISTINCT FROM asked.lookup_year
