SELECT movie_id, title, release_year, omdb_director,
       coalesce(genre_count, 0) AS genre_count, coalesce(rating_count, 0) AS rating_count, avg_rating, last_rated_at
FROM load_movies
LEFT JOIN (SELECT movie_id, count(*) AS genre_count FROM load_movie_genres GROUP BY ALL) USING (movie_id)
LEFT JOIN (
  SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating, max(rated_at) AS last_rated_at
  FROM load_ratings
  GROUP BY ALL
) USING (movie_id)
