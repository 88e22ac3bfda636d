SELECT DISTINCT record_id, address.geolocation.lat AS lat_text,
       address.geolocation.long AS lng_text, lat, lng
FROM user_feed
JOIN user_records USING (record_id)
