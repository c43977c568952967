SELECT * FROM (SELECT uid, nearest_time(ts, 3600) AS ts, vector_sum(vec) AS vec FROM valid_ticks GROUP BY 1, 2)
WHERE norm(vec) > 0
