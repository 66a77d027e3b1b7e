WITH marked AS (
  SELECT *, rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY src_order) AS starts
  FROM raw_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating)
), numbered AS (
  SELECT *, count_if(starts) OVER (PARTITION BY user_id, movie_id ORDER BY src_order)::INTEGER AS version_no FROM marked
)
SELECT user_id, movie_id, version_no, min(rating) AS rating, min(src_order) AS from_order,
       lead(min(src_order)) OVER (PARTITION BY user_id, movie_id ORDER BY version_no) AS to_order, count(*) AS row_count
FROM numbered
GROUP BY user_id, movie_id, version_no
