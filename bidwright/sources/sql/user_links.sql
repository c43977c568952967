SELECT a.uid AS uid_a, b.uid AS uid_b, cosine(a.vec, b.vec) AS score
FROM user_sums a JOIN user_sums b ON a.uid < b.uid
WHERE score > 0.99
