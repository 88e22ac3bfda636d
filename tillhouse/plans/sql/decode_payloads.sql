SELECT payload_id, attempt, route, unwrapped, shape, element_count,
       IF(shape <> 'scalar', trim(value, E' \t\r\n'), NULL) AS payload
FROM decoded_answers
