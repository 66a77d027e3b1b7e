SELECT name AS genre,
       row_number() OVER (PARTITION BY name ORDER BY avg_rating DESC, rating_count DESC, movie_id)::INTEGER AS place,
       movie_id, title, avg_rating, rating_count
FROM rating_stats JOIN stored_movie_genres USING (movie_id) JOIN stored_genres USING (genre_id)
WHERE rating_count >= 10
QUALIFY place <= 10
