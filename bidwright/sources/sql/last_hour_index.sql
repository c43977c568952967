SELECT pid, ts, cosine(s.vec, p.vec) AS score
FROM (
    SELECT * FROM (SELECT batch_end(arrived, 1) AS ts, vector_sum(vec) AS vec FROM valid_ticks GROUP BY 1)
    QUALIFY ts > max(ts) OVER () - INTERVAL 1 HOUR
) s
JOIN text_catalogue p ON true
