SELECT * FROM decoded_messages WHERE verdict = 'ok'
