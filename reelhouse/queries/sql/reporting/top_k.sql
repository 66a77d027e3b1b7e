SELECT * FROM rating_stats ORDER BY avg_rating DESC, rating_count DESC, movie_id LIMIT 5
