-- Each record of the user feed once, flattened.
SELECT DISTINCT record_id, run_at, id, email, username,
       full_name.firstname AS first_name, full_name.lastname AS last_name,
       address.city AS city, address.street AS street, address.number AS street_number,
       address.zipcode AS zipcode,
       try_cast(address.geolocation.lat AS DOUBLE) AS lat,
       try_cast(address.geolocation.long AS DOUBLE) AS lng, phone
FROM user_feed
