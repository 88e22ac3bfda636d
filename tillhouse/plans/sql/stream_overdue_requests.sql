SELECT r.payload_id, r.run_at, r.resource, count(DISTINCT a.attempt) AS timely_answers
FROM api_requests r
LEFT JOIN api_responses a
    ON a.payload_id = r.payload_id
    AND a.received_at BETWEEN r.run_at AND r.run_at + INTERVAL 1 HOUR
GROUP BY 1, 2, 3
HAVING count(*) FILTER (a.status_code BETWEEN 200 AND 299) = 0
