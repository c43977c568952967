-- Every row of tweet_feed with its verdict. The typed columns mean something only if that is 'ok'.
SELECT msg_id, arrived, parse_time(stamp) AS ts, doc ->> 'userId' AS uid,
       if(json_type(doc, '$.state') = 'VARCHAR', doc ->> 'state', NULL) AS state,
       list_filter(doc ->> '$.tweet[*]', lambda word: word IS NOT NULL) AS words,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN json_type(doc, '$.userId') IS DISTINCT FROM 'VARCHAR' OR uid = '' THEN 'bad_user'
            WHEN json_type(doc, '$.tweet') IS DISTINCT FROM 'ARRAY'
                 OR NOT list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.tweet[*]')) THEN 'bad_words'
            ELSE 'ok' END AS verdict
FROM (SELECT *, if(json_valid(payload), payload, NULL) AS doc, doc ->> 'timeStamp' AS stamp FROM tweet_feed)
