WITH versions AS (
    SELECT pid, o.vec AS old_vec, n.vec AS new_vec FROM csv_catalogue o FULL JOIN text_catalogue n USING (pid)
), audiences AS (
    SELECT pid, cosine(old_vec, new_vec) AS model_score,
           (cosine(u.vec, old_vec) > 0.90) IS TRUE AS in_old, (cosine(u.vec, new_vec) > 0.90) IS TRUE AS in_new
    FROM versions LEFT JOIN user_sums u ON true
)
SELECT pid, count(*) FILTER (in_old AND in_new) AS n_kept, count(*) FILTER (in_new AND NOT in_old) AS n_gained,
       count(*) FILTER (in_old AND NOT in_new) AS n_lost, model_score
FROM audiences
GROUP BY pid, model_score
