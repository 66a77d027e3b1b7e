WITH events AS (
  SELECT 'movies' AS source, src_order, movie_id, NULL::BIGINT AS user_id, NULL::BIGINT AS canonical_id,
         ['ERROR', 'invalid_movie', if(movie_id IS NULL, 'no movie id', 'no title')] AS event
  FROM raw_movies ANTI JOIN valid_movies USING (src_order)
  UNION ALL
  SELECT 'movies', src_order, movie_id, NULL, canonical_id,
         CASE WHEN NOT survives THEN ['SKIP', 'duplicate_movie',
           'same title and year as row ' || min(src_order) OVER (PARTITION BY trimmed_title, release_year)] END
  FROM valid_movies
  UNION ALL
  SELECT 'movies', src_order, movie_id, NULL, NULL,
         CASE outcome
           WHEN 'http_error' THEN ['WARN', 'lookup_http', 'reply ' || reply_id || ' has status ' || status]
           WHEN 'miss' THEN ['WARN', 'lookup_miss', 'reply ' || reply_id || ' names no film']
           WHEN 'exception' THEN ['ERROR', 'lookup_exception',
             'reply ' || reply_id || if(status IS NULL, ' failed in transport', ' is no JSON object')]
           WHEN 'no_reply' THEN ['ERROR', 'lookup_exception', 'the request has no reply'] END
  FROM enrich_movies
  UNION ALL
  SELECT 'ratings', src_order, movie_id, user_id, NULL,
         CASE WHEN user_id IS NULL THEN ['ERROR', 'invalid_rating', 'no user id']
              WHEN movie_id IS NULL THEN ['ERROR', 'invalid_rating', 'no movie id']
              WHEN movie_id NOT IN (SELECT movie_id FROM valid_movies)
                THEN ['SKIP', 'orphan_rating', 'the movie is not known']
              WHEN rating IS NULL OR isnan(rating)
                THEN ['ERROR', 'invalid_rating', 'the rating is missing or not a number'] END
  FROM raw_ratings
)
SELECT source, src_order, event[1] AS level, event[2] AS reason, movie_id, user_id, canonical_id, event[3] AS detail
FROM events
WHERE event IS NOT NULL
