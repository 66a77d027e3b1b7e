SELECT src_order, movie_id, title, release_year, reply_id, status, coalesce(outcome, 'no_reply') AS outcome,
       COLUMNS('^omdb_')
FROM valid_movies movie
LEFT JOIN latest_replies reply
  ON reply.lookup_title = movie.lookup_title AND reply.lookup_year IS NOT DISTINCT FROM nullif(release_year, 0)
WHERE survives
