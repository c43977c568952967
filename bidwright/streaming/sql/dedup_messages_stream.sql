SELECT DISTINCT ts, uid, state, words FROM valid_messages
