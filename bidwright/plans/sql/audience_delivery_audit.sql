WITH scores AS (SELECT pid, uid, cosine(u.vec, p.vec) > 0.90 AS likes FROM user_sums u JOIN text_catalogue p ON true),
paid AS (SELECT pid, uid, coalesce(sum(price), 0) AS cost FROM wins WHERE pid <> '' GROUP BY pid, uid)
SELECT pid, state, count(*) FILTER (likes) AS n_interested, count(cost) FILTER (likes) AS n_reached,
       coalesce(sum(cost) FILTER (likes), 0) AS cost_on_target,
       coalesce(sum(cost) FILTER (NOT likes), 0) AS cost_off_target,
       coalesce(sum(cost) FILTER (likes IS NULL), 0) AS cost_unknown
FROM scores FULL JOIN paid USING (pid, uid) LEFT JOIN user_profiles USING (uid)
WHERE likes OR cost IS NOT NULL
GROUP BY pid, state
