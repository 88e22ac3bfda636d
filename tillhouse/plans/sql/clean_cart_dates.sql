SELECT DISTINCT record_id, date_text, cart_date FROM cart_feed JOIN cart_records USING (record_id)
