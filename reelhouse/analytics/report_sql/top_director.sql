-- The most frequent director credit. Movies without one compete together as "(Unknown)".
SELECT coalesce(omdb_director, '(Unknown)') AS director, count(*) AS movie_count
FROM movies
GROUP BY ALL
ORDER BY movie_count DESC, director
LIMIT 1
