SELECT movie_id, title, release_year, decade, NULL::VARCHAR AS omdb_imdb_id, NULL::VARCHAR AS omdb_director,
       NULL::VARCHAR AS omdb_plot, NULL::BIGINT AS omdb_box_office, NULL::INTEGER AS omdb_runtime_minutes
FROM valid_movies
WHERE survives
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_order DESC) = 1
