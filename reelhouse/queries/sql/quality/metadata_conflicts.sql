WITH given AS (
  UNPIVOT (SELECT reply_id, lookup_title, lookup_year, COLUMNS('^omdb_')::VARCHAR FROM accept_responses)
  ON COLUMNS('^omdb_') INTO NAME field VALUE value
)
SELECT lookup_title, lookup_year, field, count(DISTINCT value) AS value_count,
       first(value ORDER BY reply_id) AS first_value, last(value ORDER BY reply_id) AS last_value
FROM given
GROUP BY ALL
HAVING value_count > 1
