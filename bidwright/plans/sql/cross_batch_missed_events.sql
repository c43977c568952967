WITH found AS (
    SELECT pid, uid, bool_or(sliding) AS by_window, bool_or(NOT sliding) AS by_batch
    FROM (SELECT *, false AS sliding FROM batch_sums UNION ALL SELECT uid, ts, vec, true FROM sliding_sums) u
    JOIN text_catalogue p ON cosine(u.vec, p.vec) > 0.90
    GROUP BY pid, uid
)
SELECT pid, count(*) FILTER (by_window AND by_batch) AS n_both, count(*) FILTER (NOT by_batch) AS n_sliding_only,
       count(*) FILTER (NOT by_window) AS n_batch_only
FROM found
GROUP BY pid
