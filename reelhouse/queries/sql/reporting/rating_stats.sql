-- Going through a decimal sends exact halves away from zero.
SELECT movie_id, title, round(avg(rating)::DECIMAL(28, 12), 3)::DOUBLE AS avg_rating, count(*) AS rating_count
FROM movie_ratings
GROUP BY ALL
