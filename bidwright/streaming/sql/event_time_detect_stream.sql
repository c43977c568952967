WITH windows AS (
    SELECT batch_end(t.ts, 10) AS ts, uid, count(*) AS n_ticks, vector_sum(vec) AS vec
    FROM valid_ticks t
    WHERE arrived <= t.ts + INTERVAL 60 SECOND
    GROUP BY 1, 2
)
SELECT ts, uid, pid, n_ticks, cosine(u.vec, p.vec) AS score
FROM windows u JOIN text_catalogue p ON cosine(u.vec, p.vec) > 0.90
