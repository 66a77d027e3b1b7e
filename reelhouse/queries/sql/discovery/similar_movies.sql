WITH norms AS (
  SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM stored_ratings GROUP BY ALL HAVING norm > 0
), rated AS (
  SELECT * FROM stored_ratings JOIN norms USING (movie_id)
), pairs AS (
  SELECT a.movie_id, b.movie_id AS other_id, count(*) AS common_users,
         sum(a.rating * b.rating) / (a.norm * b.norm) AS similarity
  FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY a.movie_id, b.movie_id, a.norm, b.norm
  HAVING count(*) >= 5
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 6) DESC, other_id)::INTEGER AS place,
       other_id, common_users, similarity
FROM pairs
QUALIFY place <= 10
