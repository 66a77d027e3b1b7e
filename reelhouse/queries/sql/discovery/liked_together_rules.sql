WITH likes AS (
  SELECT user_id, movie_id FROM stored_ratings WHERE rating >= 4
), baskets AS (
  SELECT count(DISTINCT user_id) AS n FROM likes
), leads AS (
  SELECT *, count(*) OVER (PARTITION BY first_id, second_id) AS holders
  FROM (
    SELECT user_id, movie_id AS first_id, NULL AS second_id FROM likes
    UNION ALL
    SELECT a.user_id, a.movie_id, b.movie_id
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  )
  QUALIFY holders >= 10
), rules AS (
  SELECT first_id, second_id, movie_id AS then_id, count(*) AS user_count, count(*) / holders AS confidence
  FROM leads JOIN likes USING (user_id)
  WHERE movie_id <> first_id AND movie_id IS DISTINCT FROM second_id
  GROUP BY first_id, second_id, movie_id, holders
)
SELECT rules.*, confidence / (fans / (SELECT n FROM baskets)) AS lift
FROM rules JOIN (SELECT movie_id AS then_id, count(*) AS fans FROM likes GROUP BY ALL) USING (then_id)
WHERE user_count >= 10 AND user_count * 1000 >= (SELECT n FROM baskets) AND confidence >= 0.5
