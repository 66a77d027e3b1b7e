-- The genre names of the surviving movie rows, numbered in order of appearance.
SELECT *, row_number() OVER (ORDER BY src_order, position) AS appearance
FROM explode_genres
WHERE src_order IN (SELECT src_order FROM dedup_movies)
