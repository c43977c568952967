SELECT msg_id, verdict, if(verdict = 'ok', source, NULL) AS source, if(verdict = 'ok', price, NULL) AS price,
       if(verdict = 'ok', volume, NULL) AS volume
FROM decoded_quotes
