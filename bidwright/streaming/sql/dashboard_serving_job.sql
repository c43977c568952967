SELECT 'revenue' AS chart, NULL::VARCHAR AS pid, NULL::VARCHAR AS code, epoch_ms(hour) AS time_ms,
       coalesce(sum(price), 0) AS value
FROM wins GROUP BY hour
UNION ALL SELECT 'map', pid, upper(state), NULL, count(*) FROM wins GROUP BY pid, upper(state)
UNION ALL SELECT 'score', pid, NULL, epoch_ms(ts), score FROM last_hour_index
