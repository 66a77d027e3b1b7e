-- The tables after one merge of the whole export, a repair and the deletions.
WITH links AS (
  SELECT movie_id, count(*) AS genre_count
  FROM extend_movie_genres SEMI JOIN extend_genres USING (genre_id) ANTI JOIN delete_requests USING (genre_id)
  GROUP BY ALL
), rated AS (
  SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating, max(rated_at) AS last_rated_at
  FROM upsert_ratings ANTI JOIN delete_requests USING (user_id)
  GROUP BY ALL
)
SELECT movie_id, title, release_year, omdb_director, coalesce(genre_count, 0) AS genre_count,
       coalesce(rating_count, 0) AS rating_count, avg_rating, last_rated_at
FROM upsert_movies ANTI JOIN delete_requests USING (movie_id)
LEFT JOIN links USING (movie_id) LEFT JOIN rated USING (movie_id)
