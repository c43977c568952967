WITH contests AS (
    SELECT c.pid, c.uid, c.score, first(e.rank_value ORDER BY place) AS to_beat, first(e.pid ORDER BY place) AS rival
    FROM candidates c LEFT JOIN entrants e ON c.msg_id = e.msg_id AND c.pid <> e.pid AND place <= 2
    GROUP BY c.msg_id, c.pid, c.uid, c.score
),
trials AS (
    SELECT *, score * trial_bid > coalesce(to_beat, 0) OR score * trial_bid = to_beat AND pid < rival AS is_won
    FROM (SELECT *, unnest(range(1, 65))::INTEGER AS trial_bid FROM contests)
)
SELECT pid, trial_bid, count(*) FILTER (is_won) AS n_won, count(DISTINCT uid) FILTER (is_won) AS n_users,
       (n_won * trial_bid)::DOUBLE AS cost, avg(score) FILTER (is_won) AS avg_score
FROM trials
GROUP BY pid, trial_bid
