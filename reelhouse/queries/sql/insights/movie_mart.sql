SELECT movie_id, title, decade, coalesce(omdb_director, '(Unknown)') AS director, genres, rating_count,
       round((rating_sum / rating_count)::DECIMAL(28, 12), 3)::DOUBLE AS avg_rating, first_rated_at, last_rated_at
FROM movie_totals
LEFT JOIN (
  SELECT movie_id, string_agg(name, '|' ORDER BY name) AS genres
  FROM stored_movie_genres JOIN stored_genres USING (genre_id)
  GROUP BY ALL
) USING (movie_id)
