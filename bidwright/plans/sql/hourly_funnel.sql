WITH user_batches AS (
    SELECT date_trunc('hour', arrived) AS hour_start, batch_end(arrived, 10) AS batch, uid,
           count(DISTINCT msg_id) AS n_messages, vector_sum(vec) AS vec
    FROM known_words
    GROUP BY 1, 2, 3
), chances AS (
    SELECT hour_start,
           first(price ORDER BY round(cosine(u.vec, p.vec) * price, 9) DESC, pid) FILTER (price > 0) AS paid
    FROM user_batches u JOIN text_catalogue p ON cosine(u.vec, p.vec) > 0.90 LEFT JOIN prices USING (pid)
    GROUP BY hour_start, batch, uid
)
SELECT hour_start, n_rows, n_valid, coalesce(n_vectorized, 0) AS n_vectorized, coalesce(n_groups, 0) AS n_groups,
       coalesce(n_events, 0) AS n_events, coalesce(n_won, 0) AS n_won, coalesce(revenue, 0) AS revenue
FROM (
    SELECT date_trunc('hour', arrived) AS hour_start, count(*) AS n_rows, count(*) FILTER (verdict = 'ok') AS n_valid
    FROM decoded_messages GROUP BY 1
)
LEFT JOIN (
    SELECT hour_start, sum(n_messages)::BIGINT AS n_vectorized, count(*) AS n_groups FROM user_batches GROUP BY 1
) USING (hour_start)
LEFT JOIN (
    SELECT hour_start, count(*) AS n_events, count(paid) AS n_won, sum(paid) AS revenue FROM chances GROUP BY 1
) USING (hour_start)
