SELECT msg_id, uid, ad_id, pid, cosine(m.vec, a.vec) AS score
FROM (SELECT msg_id, uid, vector_sum(vec) AS vec FROM known_words GROUP BY 1, 2) m
JOIN (SELECT ad_id, pid, vector_sum(vec) AS vec FROM ad_words GROUP BY 1, 2) a ON cosine(m.vec, a.vec) > 0.90
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY round(score, 9) DESC, ad_id) = 1
