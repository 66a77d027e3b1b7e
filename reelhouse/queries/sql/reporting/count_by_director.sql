SELECT director, count(*) AS movie_count FROM label_unknown GROUP BY ALL
