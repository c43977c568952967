SELECT pid, ts, uid, price
FROM wins
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY ts DESC, landed DESC, uid NULLS LAST, price DESC NULLS LAST) = 1
