SELECT * FROM user_records
