SELECT user_id, bool_and(is_new) AS is_new
FROM (SELECT user_id, false AS is_new FROM stored_users UNION ALL SELECT user_id, true FROM mergeable_ratings)
GROUP BY ALL
