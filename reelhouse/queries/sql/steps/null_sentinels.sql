SELECT reply_id, omdb_imdb_id, omdb_director, omdb_plot FROM accept_responses
