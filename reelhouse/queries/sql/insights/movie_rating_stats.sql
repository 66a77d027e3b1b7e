SELECT movie_id, title, rating_count, avg_rating, median(rating) AS median_rating, stddev_samp(rating) AS stddev_rating
FROM rating_stats JOIN stored_ratings USING (movie_id)
GROUP BY ALL
