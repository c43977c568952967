-- The price that each 10-second batch of arrivals leaves a product with.
SELECT pid, batch_end(arrived, 10) AS ts, last(bid_price ORDER BY arrived, msg_id) AS price
FROM valid_bids
GROUP BY 1, 2
