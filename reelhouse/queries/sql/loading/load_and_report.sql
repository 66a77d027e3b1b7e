WITH lines AS (
  SELECT 'top_rated_movie' AS report, title AS label, movie_id, NULL AS year, avg(rating) AS mean, count(*) AS row_count
  FROM load_movies JOIN load_ratings USING (movie_id)
  GROUP BY movie_id, title
  UNION ALL
  SELECT 'top_genres', name, NULL, NULL, avg(rating), count(*)
  FROM load_ratings JOIN load_movie_genres USING (movie_id) JOIN load_genres USING (genre_id)
  GROUP BY name
  HAVING count(*) >= 10
  UNION ALL
  SELECT 'top_director', coalesce(omdb_director, '(Unknown)'), NULL, NULL, NULL, count(*)
  FROM load_movies
  GROUP BY 2
  UNION ALL
  SELECT 'rating_by_year', release_year::VARCHAR, NULL, release_year, avg(rating), count(*)
  FROM load_movies JOIN load_ratings USING (movie_id)
  WHERE release_year IS NOT NULL
  GROUP BY release_year
), shown AS (
  SELECT *, round(mean::DECIMAL(28, 12), 3)::DOUBLE AS avg_rating FROM lines
)
SELECT report,
       row_number() OVER (PARTITION BY report ORDER BY year, avg_rating DESC, row_count DESC, movie_id, label)::INTEGER
         AS place,
       label, movie_id, avg_rating, row_count
FROM shown
QUALIFY place = 1 OR report = 'rating_by_year' OR (report = 'top_genres' AND place <= 5)
