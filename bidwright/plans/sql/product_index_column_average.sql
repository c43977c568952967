WITH scores AS (
    SELECT pid, ts, count(*) AS n_users, avg(cosine(u.vec, p.vec)) AS score
    FROM active_hours u JOIN text_catalogue p ON norm(p.vec) > 0
    GROUP BY pid, ts
)
SELECT s.*, row_number() OVER (PARTITION BY s.ts ORDER BY round(s.score, 9) DESC, s.pid)::INTEGER AS place,
       s.score - earlier.score AS score_change
FROM scores s LEFT JOIN scores earlier ON earlier.pid = s.pid AND earlier.ts = s.ts - INTERVAL 1 HOUR
