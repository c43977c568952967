SELECT batch_end(arrived, 2) AS ts, source, count(*) AS n_quotes, avg(price) AS avg_price,
       sum(volume)::BIGINT AS total_volume
FROM decoded_quotes
WHERE verdict = 'ok'
GROUP BY 1, 2
