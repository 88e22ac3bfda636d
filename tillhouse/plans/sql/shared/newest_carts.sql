-- The last record of each cart in the feed, with the first run that listed it.
SELECT *, min(run_at) OVER (PARTITION BY id) AS first_run_at
FROM cart_records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_at DESC, record_id DESC) = 1
