SELECT src_order, release_year, decade, lookup_title FROM titled_movies
