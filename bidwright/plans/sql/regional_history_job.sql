WITH means AS (
    SELECT state, nearest_time(ts, 600) AS ts, vector_mean(vec) AS vec
    FROM valid_ticks LEFT JOIN user_profiles USING (uid)
    GROUP BY 1, 2
)
SELECT pid, state, ts, cosine(m.vec, p.vec) AS score FROM means m JOIN csv_catalogue p ON true
