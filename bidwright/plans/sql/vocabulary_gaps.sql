SELECT word, count(*) AS n_uses, count(DISTINCT msg_id) AS n_messages, count(DISTINCT uid) AS n_users,
       min(ts) AS first_ts
FROM (SELECT msg_id, uid, ts, unnest(words) AS word FROM valid_messages) ANTI JOIN vocabulary USING (word)
GROUP BY word
