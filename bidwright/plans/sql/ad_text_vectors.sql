SELECT pid, n_words, a.vec, cosine(a.vec, p.vec) AS catalogue_score
FROM (SELECT pid, count(*) AS n_words, vector_sum(vec) AS vec FROM ad_words WHERE pid <> '' GROUP BY pid) a
LEFT JOIN text_catalogue p USING (pid)
