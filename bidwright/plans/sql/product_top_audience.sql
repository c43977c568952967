WITH scores AS (
    SELECT uid, pid, cosine(u.vec, p.vec) AS score
    FROM (SELECT uid, vector_sum(vec) AS vec FROM known_words GROUP BY uid) u JOIN text_catalogue p ON true
)
SELECT pid, row_number() OVER (PARTITION BY pid ORDER BY round(score, 9) DESC, uid)::INTEGER AS place, uid, state, score
FROM scores LEFT JOIN user_profiles USING (uid)
WHERE score IS NOT NULL
QUALIFY place <= 100
