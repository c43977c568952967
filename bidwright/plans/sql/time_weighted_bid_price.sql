WITH stamped AS (
    SELECT pid, ts, last(bid_price ORDER BY arrived, msg_id) AS price, count(*) AS n FROM valid_bids GROUP BY pid, ts
), standing AS (
    SELECT *, coalesce(lead(ts) OVER (PARTITION BY pid ORDER BY ts),
                       date_trunc('hour', max(ts) OVER ()) + INTERVAL 1 HOUR) AS ends
    FROM stamped
), hours AS (
    SELECT *, epoch_us(least(ends, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(ts, hour_start)) AS held
    FROM (SELECT *, unnest(range(date_trunc('hour', ts), ends, INTERVAL 1 HOUR)) AS hour_start FROM standing)
)
SELECT pid, hour_start, sum(if(ts >= hour_start, n, 0))::BIGINT AS n_bids, arg_max(price, ts) AS close_price,
       sum(price * held) / sum(held) AS avg_price
FROM hours
GROUP BY pid, hour_start
