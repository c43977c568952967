SELECT state, row_number() OVER (PARTITION BY state ORDER BY round(cost, 6) DESC, pid)::INTEGER AS place,
       pid, cnt, cost, cost / nullif(sum(cost) OVER (PARTITION BY state), 0) AS share
FROM (SELECT state, pid, count(*) AS cnt, coalesce(sum(price), 0) AS cost FROM wins WHERE pid <> '' GROUP BY 1, 2)
QUALIFY place <= 10
