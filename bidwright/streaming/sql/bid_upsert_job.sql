WITH last_bids AS (
    SELECT * FROM valid_bids QUALIFY row_number() OVER (PARTITION BY pid ORDER BY arrived DESC, msg_id DESC) = 1
)
SELECT pid, coalesce(bid_price, price) AS price, msg_id FROM prices FULL JOIN last_bids USING (pid)
