SELECT uid, pid, cosine(u.vec, p.vec) AS score FROM user_sums u JOIN text_catalogue p ON true
