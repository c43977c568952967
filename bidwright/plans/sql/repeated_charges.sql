SELECT pid, uid, ts, price, count(*) AS n_copies, min(landed) AS first_landed, max(landed) AS last_landed,
       coalesce(price * (count(*) - 1), 0) AS refund
FROM wins
GROUP BY pid, uid, ts, price
HAVING count(*) > 1
