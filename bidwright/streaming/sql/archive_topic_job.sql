SELECT strftime(coalesce(parse_time(t.tick), t.arrived), '%Y/%m/%d/%H') AS folder,
       count(*) AS n_rows, count(v.msg_id) AS n_valid, count(DISTINCT t.uid) AS n_users
FROM vector_ticks t LEFT JOIN valid_ticks v ON t.msg_id = v.msg_id
GROUP BY 1
