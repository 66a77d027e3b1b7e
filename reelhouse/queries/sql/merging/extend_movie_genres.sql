SELECT movie_id, genre_id, bool_and(is_new) AS is_new
FROM (
  SELECT movie_id, genre_id, false AS is_new FROM stored_movie_genres
  UNION ALL
  SELECT movie_id, genre_id, true FROM loaded_genre_names JOIN extend_genres USING (name)
)
GROUP BY ALL
