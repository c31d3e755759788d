-- Every raw delivery attempt, typed, with its place in the survivor order of its key.
SELECT * REPLACE (
           CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d\d-\d\d \d\d:\d\d(:\d\d)?') AND pickup_time >= '0001'
                THEN try_strptime(pickup_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS pickup_time,
           CASE WHEN regexp_full_match(delivery_time, '\d{4}-\d\d-\d\d \d\d:\d\d(:\d\d)?') AND delivery_time >= '0001'
                THEN try_strptime(delivery_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS delivery_time,
           try_cast(round(try_cast(distance_km::VARCHAR AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS distance_km
       ),
       raw.pickup_time AS raw_pickup_time,
       raw.delivery_time AS raw_delivery_time,
       raw.distance_km AS raw_distance_km,
       row_number() OVER (
           PARTITION BY delivery_id
           ORDER BY _ingested_date DESC, _source_file DESC, order_id NULLS FIRST, rider_id NULLS FIRST,
                    raw.pickup_time NULLS FIRST, raw.delivery_time NULLS FIRST, zone NULLS FIRST,
                    raw.distance_km NULLS FIRST, status NULLS FIRST
       ) AS place
FROM raw_delivery_logs AS raw
