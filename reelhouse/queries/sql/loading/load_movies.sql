SELECT * EXCLUDE (src_order)
FROM project_movies
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_order DESC) = 1
