SELECT src_order, movie.movie_id, movie.title, movie.release_year, decade, COLUMNS('^omdb_')
FROM enrich_movies JOIN titled_movies movie USING (src_order)
