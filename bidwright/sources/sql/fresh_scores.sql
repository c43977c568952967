SELECT uid, pid, ts, cosine(u.vec, p.vec) AS score
FROM (
    SELECT uid, date_trunc('second', t.ts) AS ts, vector_mean(vec) AS vec
    FROM valid_ticks t
    WHERE epoch_us(batch_end(arrived, 10)) - epoch_us(t.ts) BETWEEN 1 AND 999999
    GROUP BY 1, 2
) u
JOIN csv_catalogue p ON true
