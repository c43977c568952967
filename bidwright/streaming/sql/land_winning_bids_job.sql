SELECT pid, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new, coalesce(sum(price), 0) AS cost
FROM (
    SELECT pid, price, false AS is_new FROM wins
    UNION ALL
    SELECT pid, bid_price, true FROM entrants WHERE place = 1
)
GROUP BY pid
