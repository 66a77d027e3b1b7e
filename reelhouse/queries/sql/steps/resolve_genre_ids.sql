SELECT name, src_order, movie_id, position, genre_id FROM loaded_genre_names JOIN load_genres USING (name)
