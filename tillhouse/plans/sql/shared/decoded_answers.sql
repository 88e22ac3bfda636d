-- Each logged answer once, with the JSON value that its body yields and its outcome.
WITH found AS (
    SELECT DISTINCT *,
           regexp_extract(
               regexp_replace(body, '(?s)^.*?Markdown Content:\n|[\s\pZ]+$', '', 'g'),
               '(?s)[\[{].*') AS tail,
           CASE WHEN json_valid(body) THEN 'plain'
                WHEN json_valid(tail) THEN 'salvaged' ELSE 'failed' END AS route,
           CASE route WHEN 'plain' THEN body WHEN 'salvaged' THEN tail END AS outer_value
    FROM api_responses
),
opened AS (
    SELECT *,
           coalesce(json_type(outer_value, '$.data.content') = 'VARCHAR'
                    AND json_valid(outer_value ->> '$.data.content'), false) AS unwrapped,
           IF(unwrapped, outer_value ->> '$.data.content', outer_value) AS value
    FROM found
)
SELECT *,
       CASE WHEN json_type(value) IN ('ARRAY', 'OBJECT') THEN lower(json_type(value))
            WHEN value IS NOT NULL THEN 'scalar' END AS shape,
       IF(shape = 'array', json_array_length(value), NULL)::INT AS element_count,
       CASE WHEN status_code IS NULL THEN 'timeout'
            WHEN status_code BETWEEN 400 AND 599 THEN 'http_error'
            WHEN shape IN ('array', 'object') THEN 'accepted' ELSE 'bad_body' END AS outcome
FROM opened
