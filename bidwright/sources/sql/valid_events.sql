SELECT msg_id, arrived, parse_time(stamp) AS ts, doc ->> 'uid' AS uid, json_keys(doc, '$.score') AS pids,
       list_transform(doc ->> '$.score.*', lambda text: try_cast(text AS DOUBLE)) AS scores
FROM (SELECT *, if(json_valid(payload), payload, NULL) AS doc, doc ->> 'timeStamp' AS stamp FROM event_feed)
WHERE ts IS NOT NULL AND json_type(doc, '$.uid') = 'VARCHAR' AND uid <> '' AND json_type(doc, '$.score') = 'OBJECT'
  AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(doc, '$.score.*'))
  AND len(list_filter(scores, lambda score: isinf(score))) = 0
