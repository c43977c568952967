SELECT pid, max(b.ts) AS ts, last(b.bid_price ORDER BY b.ts, arrived, msg_id) AS bid_price, count(*) AS n_bids,
       last(b.bid_price ORDER BY b.ts, arrived, msg_id) <> last(b.bid_price ORDER BY arrived, msg_id) AS overwritten
FROM valid_bids b
GROUP BY pid
