SELECT payload_id, run_at, resource, attempt IS NOT NULL AS ok, coalesce(attempt, 5) AS attempts,
       (2 ** attempts - 2)::INT AS wait_seconds, element_count, trim(value, E' \t\r\n') AS payload
FROM fetched_pages
