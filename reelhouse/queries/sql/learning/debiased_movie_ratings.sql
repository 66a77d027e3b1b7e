-- Odd steps hold the biases of movies, even steps those of users.
WITH RECURSIVE centred AS (
  SELECT user_id, movie_id, rating - (SELECT avg(rating) FROM stored_ratings) AS excess FROM stored_ratings
), edges AS (
  SELECT 0 AS parity, user_id AS source, movie_id AS target, excess FROM centred
  UNION ALL
  SELECT 1, movie_id, user_id, excess FROM centred
), biases AS (
  SELECT DISTINCT 0 AS step, user_id AS id, 0::DOUBLE AS bias FROM centred
  UNION ALL
  SELECT step + 1, target, sum(excess - bias) / (count(*) + 10)
  FROM biases JOIN edges ON source = id AND parity = step % 2
  WHERE step < 19
  GROUP BY step, target
)
SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating,
       (SELECT avg(rating) FROM stored_ratings) + bias AS adjusted_rating
FROM stored_ratings JOIN biases ON id = movie_id AND step = 19
GROUP BY movie_id, bias
