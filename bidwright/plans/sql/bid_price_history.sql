WITH stamped AS (
    SELECT pid, ts, last(bid_price ORDER BY arrived, msg_id) AS bid_price FROM valid_bids GROUP BY pid, ts
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY ts)
              - row_number() OVER (PARTITION BY pid, bid_price ORDER BY ts) AS run
    FROM stamped
)
SELECT pid, min(ts) AS valid_from, lead(min(ts)) OVER (PARTITION BY pid ORDER BY min(ts)) AS valid_to,
       bid_price, count(*) AS n_bids
FROM numbered
GROUP BY pid, bid_price, run
