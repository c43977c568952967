WITH counts AS (
    SELECT nearest_time(stamp, 600) AS ts, tag, count(DISTINCT uid) AS n_users
    FROM (SELECT uid, parse_time(tick) AS stamp, unnest(topic) AS tag FROM tag_ticks)
    WHERE stamp IS NOT NULL AND uid <> '' AND tag <> ''
    GROUP BY 1, 2
), gains AS (
    SELECT c.*, c.n_users - coalesce(earlier.n_users, 0) AS gain
    FROM counts c LEFT JOIN counts earlier ON earlier.tag = c.tag AND earlier.ts = c.ts - INTERVAL 10 MINUTE
)
SELECT ts, row_number() OVER (PARTITION BY ts ORDER BY gain DESC, tag)::INTEGER AS place, tag, n_users, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 5
