WITH trips AS (
    SELECT rider_id, status, pickup_time AS starts, greatest(pickup_time, delivery_time) AS ends,
           max(ends) OVER (PARTITION BY rider_id ORDER BY starts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS reached
    FROM {{silver_delivery_logs}}
    WHERE rider_id IS NOT NULL AND pickup_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts > reached + INTERVAL 90 MINUTE) OVER (PARTITION BY rider_id ORDER BY starts) AS shift
    FROM trips
)
SELECT rider_id, min(starts) AS shift_start, max(ends) AS shift_end, count(*) AS trip_count,
       count(*) FILTER (status = 'failed') AS failed_trips,
       sum(greatest(date_diff('second', greatest(starts, reached), ends), 0))::BIGINT AS busy_seconds
FROM numbered
GROUP BY rider_id, shift
