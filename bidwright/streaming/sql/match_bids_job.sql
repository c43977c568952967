SELECT msg_id, batch_end(arrived, 10) AS ts, uid, pid, score, bid_price, rank_value FROM entrants WHERE place = 1
