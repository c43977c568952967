SELECT CASE grouping(pid, state, hour)
           WHEN 0 THEN 'history1h' WHEN 1 THEN 'dashboardmap' WHEN 5 THEN 'revenuemap' ELSE 'revenueflow'
       END AS table_name,
       pid, state, hour AS ts, count(*) AS cnt, coalesce(sum(price), 0) AS cost
FROM wins
GROUP BY GROUPING SETS ((pid, state, hour), (pid, state), (state), (hour))
