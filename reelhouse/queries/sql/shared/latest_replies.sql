-- The reply logged last for each request, parsed.
SELECT *
FROM responses JOIN parse_responses USING (reply_id)
QUALIFY row_number() OVER (PARTITION BY lookup_title, lookup_year ORDER BY reply_id DESC) = 1
