SELECT reply_id, omdb_runtime_minutes FROM accept_responses
