WITH batches AS (
    SELECT batch_end(e.arrived, 10) AS ts, count(*) AS n_events, count(pid) AS n_sold,
           coalesce(sum(bid_price), 0) AS revenue
    FROM valid_events e LEFT JOIN current_price_winners USING (msg_id)
    GROUP BY 1
)
SELECT s.*, (epoch_us(s.ts) - epoch_us(b.arrived)) / 1e6 AS silent_s
FROM batches s ASOF LEFT JOIN valid_bids b ON s.ts > b.arrived
