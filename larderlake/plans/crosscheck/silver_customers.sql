SELECT customer_id, name, sha256(email) AS email, sha256(phone) AS phone, city, registered_on,
       loyalty_points, _ingested_date, _source_file
FROM {{customer_versions}}
WHERE place = 1
