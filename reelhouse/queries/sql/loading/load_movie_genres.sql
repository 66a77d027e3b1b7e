SELECT DISTINCT movie_id, genre_id FROM resolve_genre_ids
