SELECT uid, vector_sum(vec) AS vec FROM valid_ticks GROUP BY uid
