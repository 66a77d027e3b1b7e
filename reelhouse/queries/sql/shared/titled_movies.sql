-- Raw movie rows with their trimmed title, release year and lookup title.
SELECT *,
       TRY_CAST(regexp_extract(title, '\(\)*[\s\v\x85\pZ]*([+-]?[0-9]+)[\s\v\x85\pZ]*\)+$', 1) AS INTEGER)
         AS release_year,
       CAST(floor(release_year / 10) * 10 AS BIGINT) || 's' AS decade,
       regexp_replace(title, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS trimmed_title,
       regexp_replace(trimmed_title, '( \(([^ ]| +[^ (])* *\))+$', '') AS lookup_title
FROM raw_movies
