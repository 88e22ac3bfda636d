SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour_start, outcome,
       count(*) AS responses,
       coalesce(sum(element_count) FILTER (outcome = 'accepted'), 0)::BIGINT AS element_count
FROM decoded_answers
GROUP BY 1, 2
