SELECT pid, epoch_ms(ts) AS time_ms, score FROM last_hour_index WHERE pid = 'pid00000'
