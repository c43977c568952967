SELECT msg_id, ts, nearest_time(ts, 1) AS ts_1s, nearest_time(ts, 60) AS ts_1m, nearest_time(ts, 600) AS ts_10m,
       nearest_time(ts, 3600) AS ts_1h, strftime(ts_10m, '%Y-%m-%dT%H:%M:%S') AS iso_10m,
       epoch_us(ts) / 1e6 AS epoch_s, (epoch_us(arrived) - epoch_us(ts)) / 1e6 AS lag_s
FROM (SELECT *, parse_time(tick) AS ts FROM vector_ticks)
