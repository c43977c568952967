SELECT batch_end(arrived, 1) AS ts, count(*) AS n_rows, count(*) FILTER (verdict = 'ok') AS n_valid,
       count(DISTINCT uid) FILTER (verdict = 'ok') AS n_users
FROM decoded_messages
GROUP BY 1
