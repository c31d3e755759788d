WITH trips AS (
    SELECT *,
           CASE WHEN status = 'success' AND delivery_duration_mins > 0 THEN delivery_duration_mins END AS timed,
           avg(if(status = 'failed', 1, 0)) OVER (PARTITION BY zone) AS zone_failure_rate,
           avg(timed) OVER (PARTITION BY zone) AS zone_minutes
    FROM {{silver_delivery_logs}}
)
SELECT rider_id, count(*) AS attempts, count(*) FILTER (status = 'failed') AS failures,
       sum(zone_failure_rate) AS expected_failures, count(DISTINCT pickup_time::DATE) AS active_days,
       avg(timed) AS avg_minutes, sum(timed) / sum(zone_minutes) FILTER (timed IS NOT NULL) AS pace_index
FROM trips
WHERE rider_id IS NOT NULL
GROUP BY rider_id
