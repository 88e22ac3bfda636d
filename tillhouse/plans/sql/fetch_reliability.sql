WITH tried AS (
    SELECT payload_id, run_at, resource, attempt AS served_at,
           unnest(generate_series(1, coalesce(attempt, 5))) AS attempt
    FROM fetched_pages
)
SELECT run_at, resource,
       count(*) FILTER (attempt = 1) AS requests,
       count(*) FILTER (served_at = 1) AS first_try,
       count(*) FILTER (attempt = 1 AND served_at IS NULL) AS gave_up,
       count(*) FILTER (outcome IS NULL OR outcome = 'timeout') AS timeouts,
       count(*) FILTER (outcome = 'http_error') AS http_errors,
       count(*) FILTER (outcome = 'bad_body') AS bad_bodies,
       sum(IF(attempt = 1, 0, 2 ** (attempt - 1)))::BIGINT AS wait_seconds
FROM tried
LEFT JOIN decoded_answers USING (payload_id, attempt)
GROUP BY run_at, resource
