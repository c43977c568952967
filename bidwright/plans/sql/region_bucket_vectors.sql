SELECT nearest_time(ts, 600) AS ts, (('0x' || md5(uid)[:8])::BIGINT % 50)::INTEGER AS region,
       count(*) AS n_ticks, vector_mean(vec) AS vec
FROM valid_ticks
GROUP BY 1, 2
