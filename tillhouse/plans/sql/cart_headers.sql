SELECT record_id, run_at, id, customer_id, cart_date FROM cart_records
