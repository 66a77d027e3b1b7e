-- The export's final ratings of the movies that it or the store has.
SELECT *
FROM last_valid_ratings
WHERE movie_id IN (SELECT movie_id FROM dedup_movies UNION SELECT movie_id FROM stored_movies)
