WITH marked AS (
    SELECT *, if(ts > lag(ts) OVER (PARTITION BY uid ORDER BY ts) + INTERVAL 60 SECOND, 1, 0) AS is_new FROM valid_ticks
), sessions AS (
    SELECT uid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_ticks, vector_sum(vec) AS vec
    FROM (SELECT *, sum(is_new) OVER (PARTITION BY uid ORDER BY ts) AS number FROM marked)
    GROUP BY uid, number
)
SELECT uid, first_ts, last_ts, n_ticks, pid, cosine(s.vec, p.vec) AS score
FROM sessions s LEFT JOIN text_catalogue p ON cosine(s.vec, p.vec) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uid, first_ts ORDER BY round(score, 9) DESC, pid) = 1
