SELECT * FROM min_support ORDER BY avg_rating DESC, rating_count DESC, genre LIMIT 5
