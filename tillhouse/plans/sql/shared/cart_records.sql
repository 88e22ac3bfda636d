-- Each record of the cart feed once, with its date read.
SELECT record_id, run_at, id, user_id AS customer_id, product_list,
       CASE WHEN part.day >= '0001' AND part.clock < '24' THEN try_cast(
           part.day || ' ' || part.clock || substr('00:00:00', length(part.clock) + 1)
           || coalesce(nullif(part.zone, ''), 'Z') AS TIMESTAMPTZ) END AS cart_date
FROM (
    SELECT DISTINCT *, regexp_extract(
        date_text,
        '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?)(Z|[+-]\d\d(?::?\d\d)?)?)?$',
        ['day', 'clock', 'zone']) AS part
    FROM cart_feed
)
