SELECT customer_id, sha256('demo-salt' || email) AS email, sha256('demo-salt' || phone) AS phone, city,
       registered_on, loyalty_points
FROM {{customer_versions}}
WHERE place = 1
