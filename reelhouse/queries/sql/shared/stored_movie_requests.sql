-- Stored movies with what they ask the metadata service.
SELECT *,
       regexp_replace(regexp_replace(title, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
                      '( \(([^ ]| +[^ (])* *\))+$', '') AS asked_title,
       nullif(release_year, 0) AS asked_year
FROM stored_movies
