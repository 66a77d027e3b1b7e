WITH fates AS (
  SELECT 'movies' AS source,
         CASE WHEN survives IS NULL THEN 'invalid_movie' WHEN NOT survives THEN 'duplicate_movie'
              WHEN src_order = max(src_order) FILTER (survives) OVER (PARTITION BY raw.movie_id) THEN 'loaded'
              ELSE 'overwritten' END AS fate
  FROM raw_movies raw LEFT JOIN valid_movies USING (src_order)
  UNION ALL
  SELECT 'ratings',
         CASE WHEN reason IS NOT NULL THEN reason
              WHEN src_order = max(src_order) FILTER (reason IS NULL) OVER (PARTITION BY user_id, movie_id)
                THEN 'loaded'
              ELSE 'overwritten' END
  FROM remap_rating_ids LEFT JOIN (SELECT src_order, reason FROM reject_log WHERE source = 'ratings') USING (src_order)
)
SELECT source, fate, count(*) AS row_count FROM fates GROUP BY ALL
