SELECT c.pid, count(*) AS n_chances, count(*) FILTER (c.pid = w.pid) AS n_won,
       count(*) FILTER (c.rank_value > 0 AND c.pid <> w.pid) AS n_outbid,
       count(*) FILTER ((c.rank_value > 0) IS NOT TRUE) AS n_absent, count(*) - count(w.pid) AS n_unsold,
       n_won / n_chances AS win_rate, coalesce(sum(c.bid_price) FILTER (c.pid = w.pid), 0) AS cost
FROM candidates c LEFT JOIN entrants w ON w.msg_id = c.msg_id AND w.place = 1
GROUP BY c.pid
