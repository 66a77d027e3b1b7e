SELECT genre_id, name FROM extend_genres
