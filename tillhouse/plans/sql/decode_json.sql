SELECT payload_id, attempt, route = 'plain' AS is_json FROM decoded_answers
