SELECT batch_end(arrived, 1) AS batch_ts, ts, uid, vector_sum(vec) AS vec, count(*) AS n_words
FROM known_words
GROUP BY 1, 2, 3
