SELECT batch_end(arrived, 10) + to_seconds(later) AS ts, uid, count(*) AS cnt
FROM (SELECT *, unnest([0, 10, 20]) AS later FROM tag_ticks WHERE uid IS NOT NULL)
GROUP BY 1, 2
