SELECT uid, pid, ts, score FROM fresh_scores WHERE score < 0.3
