SELECT pid, ts, score FROM last_hour_index
