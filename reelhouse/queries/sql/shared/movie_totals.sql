-- Every stored movie with the totals of its ratings.
SELECT movie.*, count(rating) AS rating_count, sum(rating) AS rating_sum,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM stored_movies movie LEFT JOIN stored_ratings USING (movie_id)
GROUP BY ALL
