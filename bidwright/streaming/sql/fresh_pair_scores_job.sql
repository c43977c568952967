SELECT uid, pid, ts, score FROM fresh_scores
