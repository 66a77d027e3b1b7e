SELECT (SELECT count(*) FROM raw_movies) AS movies_total,
       (SELECT count(*) FROM dedup_movies) AS movies_ok,
       (SELECT count(*) FROM raw_movies) - (SELECT count(*) FROM valid_movies) AS movies_err,
       (SELECT count(*) FROM loaded_genre_names) AS genre_links_ok,
       0::BIGINT AS genre_links_err,
       (SELECT count(*) FROM raw_ratings) AS ratings_total,
       count(user_id) FILTER (NOT isnan(rating)) AS ratings_ok,
       (SELECT count(*) FROM raw_ratings) - ratings_ok AS ratings_err,
       count(user_id) AS users_ok,
       0::BIGINT AS users_err
FROM ratings_with_movie
