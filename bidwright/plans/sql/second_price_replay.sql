SELECT w.msg_id, w.pid, w.bid_price, r.pid AS runner_up, r.rank_value / w.score AS second_price
FROM entrants w LEFT JOIN entrants r ON r.msg_id = w.msg_id AND r.place = 2
WHERE w.place = 1
