SELECT * FROM stored_movies WHERE release_year IS NOT NULL
