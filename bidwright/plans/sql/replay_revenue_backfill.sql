WITH chances AS MATERIALIZED (
    SELECT ts, uid, pid, cosine(u.vec, p.vec) AS score
    FROM (SELECT batch_end(ts, 10) AS ts, uid, vector_sum(vec) AS vec FROM known_words GROUP BY 1, 2) u
    JOIN text_catalogue p ON cosine(u.vec, p.vec) > 0.90
), stamped AS (
    SELECT pid, ts, last(bid_price ORDER BY arrived, msg_id) AS price FROM valid_bids GROUP BY pid, ts
), sold AS (
    SELECT c.ts, uid, c.pid, coalesce(b.price, p.price) AS paid
    FROM chances c ASOF LEFT JOIN stamped b ON c.pid = b.pid AND c.ts > b.ts LEFT JOIN prices p ON c.pid = p.pid
    WHERE score * paid > 0
    QUALIFY row_number() OVER (PARTITION BY c.ts, uid ORDER BY round(score * paid, 9) DESC, c.pid) = 1
)
SELECT pid, state, nearest_time(ts, 3600) AS ts, count(*) AS cnt, sum(paid) AS cost
FROM sold LEFT JOIN user_profiles USING (uid)
GROUP BY 1, 2, 3
