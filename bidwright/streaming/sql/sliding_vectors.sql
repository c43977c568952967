SELECT ts, uid, n_ticks, vec FROM sliding_sums
