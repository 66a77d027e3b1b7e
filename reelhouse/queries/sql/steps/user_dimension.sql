SELECT user_id FROM extend_users
