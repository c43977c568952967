WITH stamped AS (
    SELECT pid, ts, last(bid_price ORDER BY arrived, msg_id) AS price FROM valid_bids GROUP BY pid, ts
), audited AS (
    SELECT w.pid, w.price, coalesce(b.price, p.price) AS due,
           CASE WHEN w.price IS NULL THEN 'no_price'
                WHEN w.price = due THEN 'current'
                WHEN w.price = p.price OR EXISTS (
                    SELECT 1 FROM valid_bids v WHERE v.pid = w.pid AND v.bid_price = w.price AND v.ts <= w.ts
                ) THEN 'stale'
                ELSE 'unmatched' END AS verdict
    FROM wins w ASOF LEFT JOIN stamped b ON w.pid = b.pid AND w.ts >= b.ts LEFT JOIN prices p ON w.pid = p.pid
)
SELECT pid, verdict, count(*) AS cnt, coalesce(sum(price), 0) AS charged, coalesce(sum(due), 0) AS due
FROM audited
GROUP BY pid, verdict
