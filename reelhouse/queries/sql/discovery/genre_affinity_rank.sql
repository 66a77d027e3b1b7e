WITH RECURSIVE likes AS (
  SELECT 'u' || user_id AS fan, 'm' || movie_id AS movie, movie_id FROM stored_ratings WHERE rating >= 4
), edges AS (
  SELECT source, target, count(*) OVER (PARTITION BY source) AS degree
  FROM (SELECT fan AS source, movie AS target FROM likes UNION ALL SELECT movie, fan FROM likes)
), seeds AS (
  SELECT DISTINCT movie AS node
  FROM likes JOIN stored_movie_genres USING (movie_id) JOIN stored_genres USING (genre_id)
  WHERE name = 'Comedy'
), nodes AS (
  SELECT DISTINCT source AS node, if(source IN (FROM seeds), 1 / (SELECT count(*) FROM seeds), 0) AS start FROM edges
), scores AS (
  SELECT 0 AS step, node, start AS score FROM nodes
  UNION ALL
  SELECT step + 1, target, 0.15 * start + 0.85 * sum(score / degree)
  FROM scores JOIN edges ON source = scores.node JOIN nodes ON nodes.node = target
  WHERE step < 20
  GROUP BY step, target, start
)
SELECT node[2:]::BIGINT AS movie_id, start > 0 AS is_seed, score
FROM scores JOIN nodes USING (node)
WHERE step = 20 AND node LIKE 'm%' AND EXISTS (FROM seeds)
