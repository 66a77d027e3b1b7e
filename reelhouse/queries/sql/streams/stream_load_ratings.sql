SELECT * FROM load_ratings
