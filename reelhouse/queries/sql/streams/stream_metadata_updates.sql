WITH updates AS (
  SELECT movie_id, reply_id
  FROM stored_movie_requests
  JOIN responses ON lookup_title = asked_title AND lookup_year IS NOT DISTINCT FROM asked_year
  WHERE reply_id IN (SELECT reply_id FROM accept_responses)
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, reply_id DESC) = 1
)
SELECT movie_id, reply_id, COLUMNS('^omdb_') FROM updates JOIN accept_responses USING (reply_id)
UNION ALL
SELECT movie_id, NULL, COLUMNS('^omdb_') FROM stored_movies ANTI JOIN updates USING (movie_id)
