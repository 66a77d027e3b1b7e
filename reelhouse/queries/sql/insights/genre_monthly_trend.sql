WITH months AS (
  SELECT name AS genre, date_trunc('month', rated_on) AS month, count(*) AS n, sum(rating) AS total
  FROM dated_ratings JOIN stored_movie_genres USING (movie_id) JOIN stored_genres USING (genre_id)
  WHERE rated_on IS NOT NULL
  GROUP BY ALL
)
SELECT this.genre, strftime(this.month, '%Y-%m') AS rated_month, this.n AS rating_count,
       this.total / this.n AS avg_rating,
       sum(if(date_diff('month', earlier.month, this.month) = 1, earlier.n, 0))::BIGINT AS previous_count,
       sum(earlier.total) / sum(earlier.n) AS avg_12_months
FROM months this
JOIN months earlier ON earlier.genre = this.genre AND date_diff('month', earlier.month, this.month) BETWEEN 0 AND 11
GROUP BY ALL
