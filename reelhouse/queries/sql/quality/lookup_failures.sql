SELECT outcome, status,
       CASE WHEN outcome = 'miss'
            THEN regexp_replace(body ->> 'Error', '(key=|token=|secret=|password=)[^&\s"'']+', '\1***', 'gi')
       END AS service_error,
       count(*) AS calls, max(fetched_at)::DATE AS last_seen_on
FROM responses JOIN parse_responses USING (reply_id)
WHERE outcome <> 'hit'
GROUP BY ALL
