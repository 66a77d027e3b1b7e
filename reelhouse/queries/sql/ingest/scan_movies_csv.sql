SELECT src_order, file_name,
       TRY_CAST(regexp_extract(trimmed[list_position(header, 'movieId')], '^[+-]?[0-9]+$') AS BIGINT) AS movie_id,
       texts[list_position(header, 'title')] AS title, texts[list_position(header, 'genres')] AS genres, malformed
FROM csv_cells
WHERE source = 'movies'
