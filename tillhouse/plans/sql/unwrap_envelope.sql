SELECT payload_id, attempt, unwrapped, trim(value, E' \t\r\n') AS json_text FROM decoded_answers
