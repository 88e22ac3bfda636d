SELECT payload_id, attempt, route, trim(outer_value, E' \t\r\n') AS json_text FROM decoded_answers
