SELECT * EXCLUDE (raw_pickup_time, raw_delivery_time, raw_distance_km, place),
       round(date_diff('second', pickup_time, delivery_time) / 60, 2) AS delivery_duration_mins,
       pickup_time IS NULL OR delivery_time IS NULL OR coalesce(status <> 'success', false) AS is_incomplete
FROM {{delivery_versions}}
WHERE place = 1
