WITH looked_up AS (
  SELECT *, movie_id IN (SELECT movie_id FROM stored_movies) AS is_stored,
         movie_id IN (SELECT movie_id FROM valid_movies) AS is_exported
  FROM project_ratings LEFT JOIN duplicate_id_map USING (movie_id)
), delivered AS (
  SELECT *, coalesce(user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating), false) AS complete,
         complete AND is_stored AS merged_first, complete AND NOT is_stored AND is_exported AS replayed,
         if(replayed, coalesce(canonical_id, movie_id), movie_id) AS final_id
  FROM looked_up
), winners AS (
  SELECT * FROM delivered
  WHERE merged_first OR replayed
  QUALIFY row_number() OVER (PARTITION BY user_id, final_id ORDER BY src_order DESC) = 1
)
SELECT own.src_order,
       CASE WHEN NOT own.replayed THEN 'held' WHEN own.src_order = winners.src_order THEN 'loaded' ELSE 'superseded' END
         AS outcome,
       own.user_id, own.final_id AS movie_id, if(own.replayed, winners.rating, NULL) AS rating,
       if(own.replayed, winners.rated_at, NULL) AS rated_at
FROM delivered own LEFT JOIN winners ON own.user_id = winners.user_id AND own.final_id = winners.final_id
WHERE NOT own.merged_first
