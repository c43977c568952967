WITH weighed AS (
    SELECT uid, ts, pow(0.5, (epoch_us(max(ts) OVER (PARTITION BY uid)) - epoch_us(ts)) / 3600e6) AS factor, vec
    FROM valid_ticks
), sums AS (
    SELECT uid, max(ts) AS last_ts, count(*) AS n_ticks, sum(factor) AS weight, vector_sum(faded) AS total
    FROM (SELECT *, list_transform(vec, lambda x: x * factor) AS faded FROM weighed)
    GROUP BY uid
)
SELECT uid, last_ts, n_ticks, list_transform(total, lambda x: x / weight) AS vec FROM sums
