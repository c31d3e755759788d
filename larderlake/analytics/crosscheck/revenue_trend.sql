WITH days AS (
    SELECT order_date, city, coalesce(total_revenue, 0)::DECIMAL(21, 2) AS revenue
    FROM {{daily_revenue_by_city}}
    WHERE order_date IS NOT NULL
)
SELECT d.order_date, d.city, d.revenue,
       (sum(e.revenue) FILTER (d.order_date - e.order_date < 7))::DECIMAL(21, 2) AS revenue_7d,
       (sum(e.revenue) FILTER (e.order_date >= date_trunc('month', d.order_date)))::DECIMAL(21, 2) AS revenue_month,
       revenue_7d::DOUBLE / nullif(sum(e.revenue) FILTER (d.order_date - e.order_date BETWEEN 7 AND 13), 0) - 1
           AS growth_7d
FROM days AS d JOIN days AS e ON e.city IS NOT DISTINCT FROM d.city AND e.order_date <= d.order_date
GROUP BY 1, 2, 3
