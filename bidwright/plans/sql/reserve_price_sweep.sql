WITH sold AS (
    SELECT reserve, arg_min(bid_price, place) AS paid, arg_min(score, place) AS fit
    FROM range(65) reserves(reserve) JOIN entrants ON bid_price >= reserve
    GROUP BY reserve, msg_id
)
SELECT reserve::DOUBLE AS reserve, count(*) AS n_sold, sum(paid) AS revenue, avg(fit) AS avg_score FROM sold GROUP BY 1
