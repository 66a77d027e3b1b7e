SELECT genre, rating, count(*) AS rating_count,
       count(*) / sum(count(*)) OVER (PARTITION BY genre) AS share,
       sum(count(*)) OVER (PARTITION BY genre ORDER BY rating) / sum(count(*)) OVER (PARTITION BY genre)
         AS cumulative_share
FROM genre_ratings
GROUP BY genre, rating
