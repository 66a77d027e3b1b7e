WITH activity AS (
  SELECT user_id, count(rating) AS rating_count, avg(rating) AS avg_rating,
         min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
  FROM stored_users LEFT JOIN stored_ratings USING (user_id)
  GROUP BY ALL
), tastes AS (
  SELECT user_id, count(*) AS genre_count, first(genre ORDER BY n DESC, genre) AS top_genre
  FROM (SELECT user_id, genre, count(*) AS n FROM genre_ratings GROUP BY ALL)
  GROUP BY ALL
)
SELECT activity.*, coalesce(genre_count, 0) AS genre_count, top_genre FROM activity LEFT JOIN tastes USING (user_id)
