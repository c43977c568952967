WITH chances AS MATERIALIZED (
    SELECT ts, uid, pid, cosine(u.vec, p.vec) AS score
    FROM (SELECT batch_end(arrived, 10) AS ts, uid, vector_sum(vec) AS vec FROM known_words GROUP BY 1, 2) u
    JOIN text_catalogue p ON cosine(u.vec, p.vec) > 0.90
)
SELECT c.ts, uid, c.pid, score, coalesce(b.price, p.price) AS bid_price, score * bid_price AS rank_value
FROM chances c
ASOF LEFT JOIN batch_prices b ON c.pid = b.pid AND c.ts >= b.ts
LEFT JOIN prices p ON c.pid = p.pid
WHERE rank_value > 0
QUALIFY row_number() OVER (PARTITION BY c.ts, uid ORDER BY round(rank_value, 9) DESC, c.pid) = 1
