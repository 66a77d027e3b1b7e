SELECT name AS genre, rated_on, count(*) AS rating_count, avg(rating) AS avg_rating
FROM (SELECT DISTINCT user_id, movie_id, rating, epoch_seconds, rated_on FROM timely_ratings)
JOIN stored_movie_genres USING (movie_id) JOIN stored_genres USING (genre_id)
WHERE user_id IS NOT NULL AND NOT isnan(rating)
GROUP BY ALL
