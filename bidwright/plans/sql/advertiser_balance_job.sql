SELECT pid, count(*) AS cnt, coalesce(sum(price), 0) AS cost, avg(price) AS avg_price FROM wins GROUP BY pid
