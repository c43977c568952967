-- One row per occurrence of a vocabulary word in a valid message.
SELECT m.*, v.vec
FROM (SELECT msg_id, arrived, ts, uid, state, unnest(words) AS word FROM valid_messages) m
JOIN vocabulary v USING (word)
