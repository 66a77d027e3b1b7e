SELECT reply_id, omdb_box_office FROM accept_responses
