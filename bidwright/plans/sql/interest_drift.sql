SELECT h.uid, h.ts, earlier.ts AS prev_ts, cosine(h.vec, earlier.vec) AS score
FROM active_hours h ASOF JOIN active_hours earlier ON h.uid = earlier.uid AND h.ts > earlier.ts
