WITH RECURSIVE arcs AS (
    SELECT uid_a AS src, uid_b AS dst FROM user_links UNION ALL SELECT uid_b, uid_a FROM user_links
), reached(uid, origin) AS (
    SELECT uid, uid FROM user_sums WHERE norm(vec) > 0
    UNION
    SELECT dst, origin FROM reached JOIN arcs ON src = uid WHERE origin < dst
)
SELECT uid, min(origin) AS segment, count(*) OVER (PARTITION BY min(origin)) AS segment_size FROM reached GROUP BY uid
