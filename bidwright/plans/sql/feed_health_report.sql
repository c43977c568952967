WITH feeds AS (
    SELECT 'tweet_feed' AS feed, f.arrived, ts FROM tweet_feed f LEFT JOIN valid_messages USING (msg_id)
    UNION ALL
    SELECT 'bid_feed', f.arrived, ts FROM bid_feed f LEFT JOIN valid_bids USING (msg_id)
    UNION ALL
    SELECT 'event_feed', f.arrived, ts FROM event_feed f LEFT JOIN valid_events USING (msg_id)
)
SELECT feed, date_trunc('hour', arrived) AS hour_start, count(*) AS n_rows, count(*) - count(ts) AS n_invalid,
       count(*) FILTER (lag <= 0) AS n_early, count(*) FILTER (lag > 0 AND lag < 1) AS n_fresh,
       count(*) FILTER (lag >= 1) AS n_late, max(lag) AS max_lag_s
FROM (SELECT *, (epoch_us(arrived) - epoch_us(ts)) / 1e6 AS lag FROM feeds)
GROUP BY 1, 2
