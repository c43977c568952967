SELECT pid[4:]::INTEGER AS product_no, upper(state) AS code, count(*) AS n_ads
FROM wins
WHERE regexp_full_match(pid, 'pid[0-9]{5}')
GROUP BY 1, 2
