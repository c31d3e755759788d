WITH trips AS (SELECT * FROM {{silver_delivery_logs}} WHERE delivery_time > pickup_time)
SELECT a.delivery_id AS delivery_a, b.delivery_id AS delivery_b, a.rider_id,
       date_diff('second', greatest(a.pickup_time, b.pickup_time), least(a.delivery_time, b.delivery_time))
           AS overlap_seconds,
       coalesce(a.zone = b.zone, false) AS same_zone
FROM trips AS a
JOIN trips AS b ON a.rider_id = b.rider_id AND a.delivery_id < b.delivery_id
               AND a.pickup_time < b.delivery_time AND b.pickup_time < a.delivery_time
