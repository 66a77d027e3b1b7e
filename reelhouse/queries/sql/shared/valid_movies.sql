-- Raw movie rows with an id and a title, and the first row that has their title and year.
SELECT *,
       first_value(movie_id) OVER same_movie AS canonical_id,
       row_number() OVER same_movie = 1 AS survives
FROM titled_movies
WHERE movie_id IS NOT NULL AND title <> ''
WINDOW same_movie AS (PARTITION BY trimmed_title, release_year ORDER BY src_order)
