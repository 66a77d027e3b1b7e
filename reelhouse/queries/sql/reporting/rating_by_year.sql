SELECT release_year, round(avg(rating)::DECIMAL(28, 12), 3)::DOUBLE AS avg_rating, count(*) AS rating_count
FROM filter_known_year JOIN stored_ratings USING (movie_id)
GROUP BY ALL
ORDER BY ALL
