SELECT movie_id, coalesce(outcome, 'no_reply') AS outcome, reply.omdb_imdb_id, reply.omdb_director, reply.omdb_plot,
       reply.omdb_box_office, reply.omdb_runtime_minutes
FROM (SELECT * FROM stored_movie_requests WHERE COLUMNS('^omdb_') IS NULL)
LEFT JOIN latest_replies reply ON lookup_title = asked_title AND lookup_year IS NOT DISTINCT FROM asked_year
