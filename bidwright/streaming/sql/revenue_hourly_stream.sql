SELECT state, hour AS ts, count(*) AS cnt, coalesce(sum(price), 0) AS cost,
       count(*) FILTER (landed >= hour + INTERVAL 30 MINUTE) AS n_late
FROM wins
GROUP BY state, hour
