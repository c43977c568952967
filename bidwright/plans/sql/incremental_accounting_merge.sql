SELECT pid, state, hour AS ts, count(*) AS cnt, coalesce(sum(price), 0) AS cost,
       count(DISTINCT landed::DATE)::INTEGER AS n_runs, max(landed::DATE) AS last_run
FROM wins
GROUP BY pid, state, hour
