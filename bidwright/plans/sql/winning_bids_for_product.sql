SELECT row_number() OVER (ORDER BY ts DESC, uid NULLS LAST, price DESC NULLS LAST) AS seq, uid, pid, ts, price
FROM wins
WHERE pid = 'pid00000'
