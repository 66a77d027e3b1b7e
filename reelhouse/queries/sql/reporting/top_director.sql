SELECT * FROM count_by_director ORDER BY movie_count DESC, director LIMIT 1
