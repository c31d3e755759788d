WITH records AS (
    SELECT 'raw_orders' AS table_name, min(_ingested_date) - first(order_date ORDER BY place)::DATE AS lag_days
    FROM {{order_versions}} WHERE order_id IS NOT NULL GROUP BY order_id
    UNION ALL
    SELECT 'raw_delivery_logs', min(_ingested_date) - first(pickup_time ORDER BY place)::DATE
    FROM {{delivery_versions}} WHERE delivery_id IS NOT NULL GROUP BY delivery_id
)
SELECT table_name, lag_days::INTEGER AS lag_days, count(*) AS record_count,
       CASE WHEN lag_days IS NOT NULL THEN max(share) END AS cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY table_name, lag_days IS NULL ORDER BY lag_days) AS share FROM records)
GROUP BY table_name, lag_days
