-- The default query: the known users' ratings by genre and decade.
SELECT genre, decade, count(DISTINCT movie_id) AS movie_count, count(*) AS rating_count, avg(rating) AS avg_rating
FROM genre_ratings JOIN stored_movies USING (movie_id) JOIN stored_users USING (user_id)
GROUP BY ALL
