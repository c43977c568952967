SELECT uid, batch_end(arrived, 10) AS ts, vector_sum(vec) AS vec FROM valid_ticks GROUP BY 1, 2
