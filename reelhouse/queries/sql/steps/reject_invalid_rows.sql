SELECT * EXCLUDE (level, canonical_id) FROM reject_log WHERE reason IN ('invalid_movie', 'invalid_rating')
