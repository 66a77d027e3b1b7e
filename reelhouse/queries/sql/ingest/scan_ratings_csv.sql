WITH numbers AS (
  SELECT *,
         [regexp_extract(cell, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') FOR cell IN trimmed] AS decimals,
         [TRY_CAST(regexp_extract(cell, '^[+-]?[0-9]+$') AS BIGINT) FOR cell IN trimmed] AS integers,
         TRY_CAST(decimals[list_position(header, 'rating')] AS DOUBLE) AS value
  FROM csv_cells
  WHERE source = 'ratings'
)
SELECT src_order, file_name, integers[list_position(header, 'userId')] AS user_id,
       integers[list_position(header, 'movieId')] AS movie_id, if(isfinite(value), value, NULL) AS rating,
       TRY_CAST(trunc(TRY_CAST(decimals[list_position(header, 'timestamp')] AS DECIMAL(38, 18))) AS BIGINT)
         AS epoch_seconds,
       malformed
FROM numbers
