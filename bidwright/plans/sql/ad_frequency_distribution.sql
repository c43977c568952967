SELECT pid, times_shown, count(*) AS n_user_days, sum(paid) AS cost
FROM (
    SELECT pid, count(*) AS times_shown, coalesce(sum(price), 0) AS paid
    FROM wins
    WHERE uid IS NOT NULL AND pid <> ''
    GROUP BY pid, uid, ts::DATE
)
GROUP BY pid, times_shown
