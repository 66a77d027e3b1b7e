WITH points AS (
  SELECT name AS genre, rating_sum / rating_count AS y, unnest(['box_office', 'runtime', 'release_year']) AS attribute,
         unnest([omdb_box_office, omdb_runtime_minutes, release_year]) AS x
  FROM movie_totals JOIN stored_movie_genres USING (movie_id) JOIN stored_genres USING (genre_id)
  WHERE rating_count >= 10
)
SELECT genre, attribute, count(*) AS movie_count,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM points
WHERE x IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 3
