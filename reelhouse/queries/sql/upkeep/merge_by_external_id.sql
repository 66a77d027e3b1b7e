WITH members AS (
  SELECT movie_id AS source_movie_id, min(movie_id) OVER (PARTITION BY omdb_imdb_id) AS staying_id
  FROM stored_movies
  QUALIFY count(omdb_imdb_id) OVER (PARTITION BY omdb_imdb_id) > 1
)
SELECT user_id, staying_id AS movie_id, source_movie_id, rating, rated_at
FROM stored_ratings JOIN members ON source_movie_id = stored_ratings.movie_id
QUALIFY row_number() OVER (PARTITION BY user_id, staying_id ORDER BY rated_at DESC NULLS LAST, source_movie_id) = 1
