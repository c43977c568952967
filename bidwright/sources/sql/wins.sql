-- The ledger with each win's state and billing hour.
SELECT pid, uid, if(isfinite(price), price, NULL) AS price, ts, landed, state, nearest_time(ts, 3600) AS hour
FROM winning_bids LEFT JOIN user_profiles USING (uid)
