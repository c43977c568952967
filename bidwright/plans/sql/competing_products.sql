SELECT l.pid, w.pid AS rival_pid, count(*) AS n_lost, count(DISTINCT l.uid) AS n_users,
       avg(w.rank_value / l.score) AS level_price
FROM entrants l JOIN entrants w ON w.msg_id = l.msg_id AND w.place = 1 AND l.place > 1
GROUP BY 1, 2
