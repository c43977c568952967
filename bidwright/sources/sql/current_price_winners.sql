WITH priced AS (
    SELECT msg_id, c.ts, uid, c.pid, score, coalesce(b.price, c.bid_price) AS bid_price
    FROM (SELECT * REPLACE (batch_end(arrived, 10) AS ts) FROM candidates) c
    ASOF LEFT JOIN batch_prices b ON c.pid = b.pid AND c.ts >= b.ts
)
SELECT *, score * bid_price AS rank_value
FROM priced
WHERE rank_value > 0
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY rank_value DESC, pid) = 1
