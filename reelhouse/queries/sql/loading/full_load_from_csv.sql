-- input raw_movies: scan_movies_csv
-- input raw_ratings: scan_ratings_csv
SELECT movie_id, title, release_year, omdb_director, genres, rating_count, avg_rating, last_rated_at
FROM full_load
LEFT JOIN (
  SELECT movie_id, string_agg(DISTINCT name, '|' ORDER BY name) AS genres FROM loaded_genre_names GROUP BY ALL
) USING (movie_id)
