SELECT d.msg_id, d.verdict, v.ts, v.uid, v.state, v.words
FROM decoded_messages d LEFT JOIN valid_messages v ON d.msg_id = v.msg_id
