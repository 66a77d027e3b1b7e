WITH sides AS (
  SELECT rating, true AS exported
  FROM raw_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating)
  UNION ALL
  SELECT rating, false FROM stored_ratings
), counts AS (
  SELECT if(rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5), rating::VARCHAR, 'off_scale') AS value,
         count(*) FILTER (exported) AS export_rows, count(*) FILTER (NOT exported) AS stored_rows
  FROM sides
  GROUP BY ALL
), shares AS (
  SELECT *, export_rows / nullif(sum(export_rows) OVER (), 0) AS export_share,
         stored_rows / nullif(sum(stored_rows) OVER (), 0) AS stored_share,
         (export_rows + 0.5)::DOUBLE / sum(export_rows + 0.5) OVER () AS exported,
         (stored_rows + 0.5)::DOUBLE / sum(stored_rows + 0.5) OVER () AS stored
  FROM counts
)
SELECT * EXCLUDE (exported, stored), (exported - stored) * ln(exported / stored) AS drift FROM shares
