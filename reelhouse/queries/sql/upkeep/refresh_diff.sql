WITH old_names AS (
  SELECT movie_id, name
  FROM stored_movies JOIN stored_movie_genres USING (movie_id) JOIN stored_genres USING (genre_id)
), new_names AS (
  SELECT movie_id, name FROM loaded_genre_names
), added AS (
  SELECT movie_id, string_agg(name, '|' ORDER BY name) AS genres_added
  FROM (FROM new_names EXCEPT FROM old_names)
  GROUP BY ALL
), removed AS (
  SELECT movie_id, string_agg(name, '|' ORDER BY name) AS genres_removed
  FROM (FROM old_names EXCEPT FROM new_names)
  GROUP BY ALL
), titles AS (
  SELECT movie_id, stored.title AS old_title, fresh.title AS new_title
  FROM stored_movies stored FULL JOIN load_movies_offline fresh USING (movie_id)
)
SELECT movie_id,
       CASE WHEN old_title IS NULL THEN 'added' WHEN new_title IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       old_title, new_title, genres_added, genres_removed
FROM titles LEFT JOIN added USING (movie_id) LEFT JOIN removed USING (movie_id)
WHERE old_title IS DISTINCT FROM new_title OR genres_added IS NOT NULL OR genres_removed IS NOT NULL
