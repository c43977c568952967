WITH lengths AS (SELECT unnest([10, 30, 60, 600, 3600]) AS window_s),
histories AS (
    SELECT window_s, t.uid, t.vec, vector_sum(p.vec) AS past
    FROM valid_ticks t JOIN valid_ticks p ON t.uid = p.uid AND p.ts < t.ts
    JOIN lengths ON p.ts >= t.ts - to_seconds(window_s)
    GROUP BY window_s, t.msg_id, t.uid, t.vec
),
per_user AS (
    SELECT window_s, uid, count(*) AS n, count(*) FILTER (score > 0.90) AS n_close, sum(score) AS scores
    FROM (SELECT *, cosine(vec, past) AS score FROM histories) WHERE score IS NOT NULL
    GROUP BY window_s, uid
)
SELECT window_s, coalesce(sum(n), 0)::BIGINT AS n_tested, count(uid) AS n_users,
       coalesce(sum(n_close), 0)::BIGINT AS n_close, sum(scores) / sum(n) AS avg_score, avg(scores / n) AS avg_user_score
FROM lengths LEFT JOIN per_user USING (window_s)
GROUP BY window_s
