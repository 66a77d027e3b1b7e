SELECT genre, round(avg(rating)::DECIMAL(28, 12), 3)::DOUBLE AS avg_rating, count(*) AS rating_count
FROM genre_ratings
GROUP BY genre
HAVING rating_count >= 10
