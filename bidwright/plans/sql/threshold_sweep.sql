WITH pairs AS MATERIALIZED (
    SELECT uid, pid, {'uid': uid, 'ts': ts} AS event, cosine(u.vec, p.vec) AS score
    FROM batch_sums u JOIN text_catalogue p ON cosine(u.vec, p.vec) > 0.80
)
SELECT pct::INTEGER AS threshold_pct, count(score) AS n_pairs, count(DISTINCT event) AS n_events,
       count(DISTINCT uid) AS n_users, count(DISTINCT pid) AS n_products
FROM range(80, 100) thresholds(pct) LEFT JOIN pairs ON score > pct / 100
GROUP BY pct
