SELECT DISTINCT user_id FROM load_ratings
