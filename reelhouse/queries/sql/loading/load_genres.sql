SELECT row_number() OVER (ORDER BY min(appearance)) AS genre_id, name FROM loaded_genre_names GROUP BY name
