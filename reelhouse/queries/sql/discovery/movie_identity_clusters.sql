WITH RECURSIVE links AS (
  SELECT DISTINCT a.movie_id, b.movie_id AS other_id
  FROM valid_movies a JOIN valid_movies b
    ON a.trimmed_title = b.trimmed_title AND a.release_year IS NOT DISTINCT FROM b.release_year
), reachable AS (
  SELECT * FROM links
  UNION
  SELECT reachable.movie_id, links.other_id FROM reachable JOIN links ON links.movie_id = reachable.other_id
)
SELECT movie_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
