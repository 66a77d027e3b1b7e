SELECT src_order, release_year, decade FROM titled_movies
