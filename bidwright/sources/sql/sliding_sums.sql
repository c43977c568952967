SELECT uid, batch_end(arrived, 10) + to_seconds(later) AS ts, vector_sum(vec) AS vec, count(*) AS n_ticks
FROM (SELECT *, unnest(range(0, 60, 10)) AS later FROM valid_ticks)
GROUP BY 1, 2
