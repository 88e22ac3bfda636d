-- Each request with its first accepted answer among five attempts, if there is one.
SELECT r.payload_id, r.run_at, r.resource, a.attempt, a.shape, a.element_count, a.value
FROM api_requests r
LEFT JOIN decoded_answers a
    ON a.payload_id = r.payload_id AND a.outcome = 'accepted' AND a.attempt BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY r.payload_id ORDER BY a.attempt) = 1
