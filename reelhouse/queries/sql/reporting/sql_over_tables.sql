SELECT 'top_rated_movie' AS report, 1 AS place, title AS label, movie_id, avg_rating, rating_count AS row_count
FROM top_rated_movie
UNION ALL
SELECT 'top_genres', row_number() OVER (ORDER BY avg_rating DESC, rating_count DESC, genre)::INTEGER, genre, NULL,
       avg_rating, rating_count
FROM top_genres
UNION ALL
SELECT 'top_director', 1, director, NULL, NULL, movie_count FROM top_director
UNION ALL
SELECT 'rating_by_year', row_number() OVER (ORDER BY release_year)::INTEGER, release_year::VARCHAR, NULL,
       avg_rating, rating_count
FROM rating_by_year
