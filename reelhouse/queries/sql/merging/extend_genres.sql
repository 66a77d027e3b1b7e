SELECT genre_id, name, false AS is_new FROM stored_genres
UNION ALL
SELECT (SELECT coalesce(max(genre_id), 0) FROM stored_genres) + row_number() OVER (ORDER BY genre_id), name, true
FROM load_genres ANTI JOIN stored_genres USING (name)
