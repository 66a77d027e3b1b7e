SELECT batch.*,
       CASE WHEN stored.rating IS NULL THEN 'inserted'
            WHEN batch.rating = stored.rating AND batch.rated_at IS NOT DISTINCT FROM stored.rated_at THEN 'unchanged'
            ELSE 'updated' END AS action
FROM mergeable_ratings batch LEFT JOIN stored_ratings stored USING (user_id, movie_id)
UNION ALL
SELECT *, 'kept' FROM stored_ratings ANTI JOIN mergeable_ratings USING (user_id, movie_id)
