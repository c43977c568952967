WITH spans AS (
    SELECT uid, count(*) OVER (PARTITION BY uid ORDER BY epoch_us(ts) RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS n
    FROM (SELECT DISTINCT uid, ts FROM valid_messages)
)
SELECT f.uid, pid, peak, count(pid) AS cnt, coalesce(sum(price), 0) AS cost
FROM (SELECT uid, max(n) AS peak FROM spans GROUP BY uid HAVING peak > 30) f
LEFT JOIN wins w ON f.uid = w.uid AND pid <> ''
GROUP BY f.uid, pid, peak
