WITH slots AS (
    SELECT pid, state, hour(ts)::INTEGER AS hour_of_day, count(DISTINCT uid) AS n_users, count(*) AS n_events
    FROM candidates JOIN user_profiles USING (uid)
    WHERE score > 0.90 AND state IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT pid,
       row_number() OVER (PARTITION BY pid ORDER BY n_users DESC, n_events DESC, state, hour_of_day)::INTEGER AS place,
       state, hour_of_day, n_users, n_events
FROM slots
QUALIFY place <= 3
