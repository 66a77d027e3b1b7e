SELECT src_order, title, lookup_title FROM titled_movies
