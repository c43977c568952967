SELECT *, sum(cost) OVER (PARTITION BY pid ORDER BY ts) AS balance,
       sum(cost) OVER (PARTITION BY pid ORDER BY ts RANGE INTERVAL 23 HOUR PRECEDING) AS cost_24h
FROM (SELECT pid, hour AS ts, count(*) AS cnt, coalesce(sum(price), 0) AS cost FROM wins GROUP BY pid, hour)
