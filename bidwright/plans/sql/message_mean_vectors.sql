SELECT msg_id, uid, n_known, len(words) - n_known AS n_unknown, vec
FROM (SELECT msg_id, count(*) AS n_known, vector_mean(vec) AS vec FROM known_words GROUP BY msg_id)
JOIN valid_messages USING (msg_id)
