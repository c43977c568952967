-- Each candidate of each valid event, valued at the stored price.
SELECT c.*, p.price AS bid_price, score * p.price AS rank_value
FROM (SELECT msg_id, arrived, ts, uid, unnest(pids) AS pid, unnest(scores) AS score FROM valid_events) c
LEFT JOIN prices p USING (pid)
WHERE score IS NOT NULL
