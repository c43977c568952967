WITH interests AS (
    SELECT is_live, batch_end(clock, 10) AS ts, uid, vector_sum(vec) AS vec
    FROM (SELECT uid, vec, unnest([true, false]) AS is_live, unnest([arrived, ts]) AS clock FROM known_words)
    GROUP BY 1, 2, 3
), chances AS MATERIALIZED (
    SELECT is_live, ts, uid, pid, cosine(u.vec, p.vec) AS score
    FROM interests u JOIN text_catalogue p ON cosine(u.vec, p.vec) > 0.90
), changes AS (
    SELECT is_live, pid, clock, last(bid_price ORDER BY arrived, msg_id) AS price
    FROM (SELECT *, unnest([true, false]) AS is_live, unnest([arrived, ts]) AS clock FROM valid_bids)
    GROUP BY 1, 2, 3
), sold AS (
    SELECT c.is_live, c.pid, coalesce(b.price, p.price) AS paid
    FROM chances c
    ASOF LEFT JOIN changes b ON c.is_live = b.is_live AND c.pid = b.pid AND c.ts > b.clock
    LEFT JOIN prices p ON c.pid = p.pid
    WHERE score * paid > 0
    QUALIFY row_number() OVER (PARTITION BY c.is_live, c.ts, uid ORDER BY round(score * paid, 9) DESC, c.pid) = 1
)
SELECT pid, count(*) FILTER (is_live) AS live_cnt, sum(if(is_live, paid, 0)) AS live_cost,
       count(*) FILTER (NOT is_live) AS backfill_cnt, sum(if(is_live, 0, paid)) AS backfill_cost,
       live_cost - backfill_cost AS overcharge
FROM sold
GROUP BY pid
