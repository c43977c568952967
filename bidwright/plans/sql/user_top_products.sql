SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY round(score, 9) DESC, pid)::INTEGER AS place, pid, score
FROM (SELECT uid, pid, cosine(u.vec, p.vec) AS score FROM user_sums u JOIN text_catalogue p ON true)
WHERE score IS NOT NULL
QUALIFY place <= 5
