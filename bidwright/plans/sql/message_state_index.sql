WITH traffic AS (
    SELECT upper(state) AS code, nearest_time(ts, 3600) AS ts, count(DISTINCT msg_id) AS n_messages,
           vector_sum(vec) AS vec
    FROM known_words
    GROUP BY 1, 2
)
SELECT pid, code, ts, n_messages, cosine(t.vec, p.vec) AS score FROM traffic t JOIN text_catalogue p ON true
