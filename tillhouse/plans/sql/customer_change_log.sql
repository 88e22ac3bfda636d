WITH versions AS (
    SELECT * FROM customers
    UNION ALL BY NAME
    SELECT * FROM user_records
    WHERE id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY id, run_at)
),
fields AS (
    SELECT id, run_at,
           unnest(['email', 'username', 'first_name', 'last_name', 'city', 'street',
                   'street_number', 'zipcode', 'phone']) AS field_name,
           unnest([email, username, first_name, last_name, city, street,
                   street_number::VARCHAR, zipcode, phone]) AS new_value
    FROM versions
)
SELECT id AS customer_id, run_at, field_name, lag(new_value) OVER in_turn AS old_value, new_value
FROM fields
WINDOW in_turn AS (PARTITION BY id, field_name ORDER BY run_at NULLS FIRST)
QUALIFY row_number() OVER in_turn > 1 AND old_value IS DISTINCT FROM new_value
