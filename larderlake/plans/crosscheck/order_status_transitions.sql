WITH daily AS (
    SELECT * FROM {{order_versions}}
    WHERE order_id IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY order_id, _ingested_date)
),
steps AS (
    SELECT order_id, _ingested_date, lag(status) OVER by_load AS from_status, status AS to_status,
           first(_ingested_date) OVER by_load AS first_load
    FROM daily
    WINDOW by_load AS (PARTITION BY order_id ORDER BY _ingested_date)
),
transitions AS (
    SELECT *,
           _ingested_date - lag(_ingested_date, 1, first_load) OVER (PARTITION BY order_id ORDER BY _ingested_date) AS wait
    FROM steps
    WHERE _ingested_date > first_load AND from_status IS DISTINCT FROM to_status
)
SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT order_id) AS order_count,
       avg(wait) AS avg_wait_days, max(wait)::INTEGER AS max_wait_days
FROM transitions
GROUP BY ALL
