SELECT ts, uid, list(pid ORDER BY pid) AS pids, list(cosine(u.vec, p.vec) ORDER BY pid) AS scores
FROM batch_sums u JOIN text_catalogue p ON cosine(u.vec, p.vec) > 0.90
GROUP BY ts, uid
