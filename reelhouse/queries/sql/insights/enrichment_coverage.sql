SELECT coalesce(decade, '(Unknown)') AS decade, count(*) AS movie_count, count(omdb_imdb_id) AS with_id,
       count(omdb_director) AS with_director, count(omdb_plot) AS with_plot, count(omdb_box_office) AS with_box_office,
       count(omdb_runtime_minutes) AS with_runtime, count(*) FILTER (bare) AS bare_movies,
       sum(if(bare, rating_count, 0))::BIGINT AS bare_ratings
FROM (
  SELECT *, coalesce(omdb_imdb_id, omdb_director, omdb_plot) IS NULL
              AND coalesce(omdb_box_office, omdb_runtime_minutes) IS NULL AS bare
  FROM movie_totals
)
GROUP BY 1
