SELECT status_code, outcome, IF(outcome IN ('accepted', 'bad_body'), shape, NULL) AS shape,
       count(*) AS answers
FROM decoded_answers GROUP BY 1, 2, 3
