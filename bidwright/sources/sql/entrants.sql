-- The candidates that compete at the stored prices. Place 1 wins.
SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY rank_value DESC, pid) AS place
FROM candidates
WHERE rank_value > 0
