SELECT msg_id, arrived, parse_time(tick) AS ts, uid, topic AS vec, weight
FROM vector_ticks
WHERE ts IS NOT NULL AND uid <> '' AND len(topic) = 10 AND len(list_filter(topic, lambda x: isfinite(x))) = 10
