SELECT ts, uid, pid, cosine(u.vec, p.vec) AS score
FROM batch_sums u JOIN csv_catalogue p ON cosine(u.vec, p.vec) > 0.97
