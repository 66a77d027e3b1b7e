WITH objects AS (
  SELECT reply_id, status,
         CASE WHEN status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS body
  FROM responses
), last_fields AS (
  SELECT reply_id, field.key, field.type, field.value ->> '$' AS text
  FROM objects, json_each(body) AS field
  QUALIFY row_number() OVER (PARTITION BY reply_id, field.key ORDER BY field.id DESC) = 1
), hit_fields AS (
  SELECT reply_id, key, text, regexp_replace(text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS trimmed,
         regexp_extract(
           CASE key WHEN 'BoxOffice' THEN regexp_replace(text, '[$,]', '', 'g')
                    ELSE regexp_replace(lower(trimmed), ' min$', '') END,
           '^[\s\v\x85\pZ]*([+-]?[0-9]+)[\s\v\x85\pZ]*$', 1) AS digits
  FROM last_fields
  WHERE type = 'VARCHAR' AND reply_id IN (SELECT reply_id FROM last_fields WHERE key = 'Response' AND text = 'True')
), hits AS (
  SELECT reply_id,
         max(text) FILTER (key = 'imdbID') AS omdb_imdb_id,
         max(text) FILTER (key = 'Director') AS omdb_director,
         max(text) FILTER (key = 'Plot') AS omdb_plot,
         max(TRY_CAST(digits AS BIGINT)) FILTER (key = 'BoxOffice') AS omdb_box_office,
         max(TRY_CAST(digits AS INTEGER)) FILTER (key = 'Runtime') AS omdb_runtime_minutes
  FROM hit_fields
  WHERE upper(trimmed) NOT IN ('', 'N/A')
  GROUP BY reply_id
)
SELECT objects.reply_id,
       CASE WHEN status <> 200 THEN 'http_error' WHEN body IS NULL THEN 'exception'
            WHEN hits.reply_id IS NULL THEN 'miss' ELSE 'hit' END AS outcome,
       hits.* EXCLUDE (reply_id)
FROM objects LEFT JOIN hits ON hits.reply_id = objects.reply_id
