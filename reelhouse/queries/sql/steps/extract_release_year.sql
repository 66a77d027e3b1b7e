SELECT src_order, title, release_year FROM titled_movies
