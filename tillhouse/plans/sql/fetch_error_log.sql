SELECT r.payload_id, made.attempt::INT AS attempt, r.run_at, r.resource, r.path, a.status_code,
       CASE WHEN a.status_code IS NULL THEN 'timeout' WHEN a.outcome = 'http_error' THEN 'http_error'
            WHEN a.route = 'failed' THEN 'not_json' ELSE 'bad_shape' END AS cause,
       a.body, made.attempt = 5 AS gave_up
FROM api_requests r
JOIN fetched_pages p ON p.payload_id = r.payload_id
JOIN range(1, 6) made(attempt) ON made.attempt < coalesce(p.attempt, 6)
LEFT JOIN decoded_answers a ON a.payload_id = r.payload_id AND a.attempt = made.attempt
