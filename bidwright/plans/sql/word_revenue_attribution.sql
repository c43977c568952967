WITH won AS MATERIALIZED (
    SELECT batch, uid, pid, price, p.vec AS towards, list_dot_product(u.vec, p.vec) AS whole
    FROM (SELECT batch_end(arrived, 10) AS batch, uid, vector_sum(vec) AS vec FROM known_words GROUP BY 1, 2) u
    JOIN text_catalogue p ON cosine(u.vec, p.vec) > 0.90
    JOIN prices USING (pid)
    WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY batch, uid ORDER BY round(cosine(u.vec, p.vec) * price, 9) DESC, pid) = 1
)
SELECT pid, word, count(DISTINCT (batch, won.uid)) AS n_wins, count(*) AS n_uses,
       sum(list_dot_product(vec, towards) / whole * price) AS revenue
FROM known_words k JOIN won ON k.uid = won.uid AND batch_end(arrived, 10) = batch
GROUP BY pid, word
