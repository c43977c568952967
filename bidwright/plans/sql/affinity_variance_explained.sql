WITH scores AS MATERIALIZED (
    SELECT pid, unnest(['when', 'where', 'whom']) AS factor,
           unnest([nearest_time(t.ts, 3600)::VARCHAR, state, uid]) AS level, cosine(t.vec, p.vec) AS score
    FROM valid_ticks t LEFT JOIN user_profiles USING (uid) JOIN text_catalogue p ON cosine(t.vec, p.vec) IS NOT NULL
)
SELECT pid, factor, count(*) AS n_ticks, count(DISTINCT [level]) AS n_groups, var_pop(score) AS variance,
       if(variance >= 1e-12, var_pop(mean) / variance, NULL) AS share,
       1 - (1 - share) * (n_ticks - 1) / nullif(n_ticks - n_groups, 0) AS adjusted_share
FROM (SELECT *, avg(score) OVER (PARTITION BY pid, factor, level) AS mean FROM scores)
GROUP BY pid, factor
