SELECT ts, uid, vec, parse_number(t.weight) AS weight
FROM valid_ticks t
QUALIFY ts >= date_trunc('hour', max(ts) OVER ())
