WITH events AS (
    SELECT DISTINCT delivery_id, zone, pickup_time, status
    FROM {{delivery_versions}}
    WHERE delivery_id IS NOT NULL AND pickup_time IS NOT NULL AND status IN ('success', 'failed')
)
SELECT zone, time_bucket(INTERVAL 6 HOUR, pickup_time) - to_hours(back) AS window_start,
       window_start + INTERVAL 24 HOUR AS window_end, count(*) AS attempts,
       count(*) FILTER (status = 'failed') AS failures, failures / attempts AS failure_rate
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM events)
GROUP BY 1, 2
