SELECT symbol, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(uid, '(?s).')) AS symbol FROM tag_ticks)
GROUP BY symbol
