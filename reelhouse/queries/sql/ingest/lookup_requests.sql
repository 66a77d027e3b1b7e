SELECT lookup_title, nullif(release_year, 0) AS lookup_year, 'movie' AS lookup_type, 'json' AS reply_format,
       count(*) AS movie_rows
FROM valid_movies
WHERE survives
GROUP BY ALL
