WITH reported AS (
    SELECT uid, last(state ORDER BY ts, arrived, msg_id) AS state FROM valid_messages m WHERE m.state <> '' GROUP BY uid
)
SELECT coalesce(p.uid, r.uid) AS uid, coalesce(r.state, p.state) AS state,
       CASE WHEN p.uid IS NULL THEN 'inserted' WHEN r.uid IS NULL OR r.state = p.state THEN 'kept' ELSE 'updated'
       END AS outcome
FROM user_profiles p FULL JOIN reported r ON p.uid = r.uid
