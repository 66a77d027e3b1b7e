SELECT release_year, movie_id, title FROM filter_known_year ORDER BY release_year, movie_id
