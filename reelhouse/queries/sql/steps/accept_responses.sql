SELECT reply_id, lookup_title, lookup_year, COLUMNS('^omdb_')
FROM parse_responses JOIN responses USING (reply_id)
WHERE outcome = 'hit'
