SELECT epoch_ms(hour) AS time_ms, coalesce(sum(price), 0) AS revenue FROM wins GROUP BY hour
