WITH pairs AS (
    SELECT e.msg_id, c.pid, b.msg_id AS bid_id, c.score * b.bid_price AS worth
    FROM valid_events e
    LEFT JOIN candidates c ON c.msg_id = e.msg_id
    LEFT JOIN valid_bids b ON b.pid = c.pid AND batch_end(b.arrived, 10) = batch_end(e.arrived, 10)
)
SELECT msg_id, count(DISTINCT pid) AS n_candidates, count(DISTINCT pid) FILTER (bid_id IS NOT NULL) AS n_priced,
       count(bid_id) AS n_pairs, first(pid ORDER BY worth DESC, pid) FILTER (worth > 0) AS pid,
       max(worth) FILTER (worth > 0) AS rank_value
FROM pairs
GROUP BY msg_id
