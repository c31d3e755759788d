WITH days AS (
    SELECT order_date, city, total_revenue, (total_revenue * 100)::BIGINT AS cents,
           median(cents) OVER (PARTITION BY city, dayofweek(order_date)) AS usual
    FROM {{daily_revenue_by_city}}
    WHERE order_date IS NOT NULL AND total_revenue IS NOT NULL
),
spreads AS (
    SELECT *, median(abs(cents - usual)) OVER (PARTITION BY city, dayofweek(order_date)) AS deviation FROM days
)
SELECT order_date, city, total_revenue, usual / 100 AS usual_revenue, deviation / 100 AS spread,
       (cents - usual) / nullif(deviation, 0) AS score, coalesce(abs(score) > 5, false) AS is_anomaly
FROM spreads
