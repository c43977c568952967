SELECT msg_id, arrived, fields[1] AS source, parse_number(fields[3]) AS price,
       if(regexp_full_match(fields[4], '[+-]?[0-9]+'), try_cast(fields[4] AS INTEGER), NULL) AS volume,
       CASE WHEN fields[4] IS NULL THEN 'short_line' WHEN price IS NULL THEN 'bad_price'
            WHEN volume IS NULL THEN 'bad_volume' ELSE 'ok' END AS verdict
FROM (SELECT *, string_split(line, ';') AS fields FROM price_ticks)
