SELECT batch.*,
       CASE WHEN stored.movie_id IS NULL THEN 'inserted'
            WHEN batch IS NOT DISTINCT FROM stored THEN 'unchanged' ELSE 'updated' END AS action
FROM load_movies batch LEFT JOIN stored_movies stored ON stored.movie_id = batch.movie_id
UNION ALL
SELECT *, 'kept' FROM stored_movies ANTI JOIN load_movies USING (movie_id)
