SELECT src_order, user_id, movie_id AS delivered_id, coalesce(canonical_id, movie_id) AS movie_id
FROM raw_ratings LEFT JOIN duplicate_id_map USING (movie_id)
