WITH members AS (
    SELECT customer_id, date_trunc('month', registered_on)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM {{silver_customers}}
    WHERE customer_id IS NOT NULL AND registered_on IS NOT NULL
),
months AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since, cohort_size,
           count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
           coalesce(sum(order_total), 0)::DECIMAL(21, 2) AS revenue
    FROM {{silver_orders}} JOIN members USING (customer_id)
    WHERE status = 'delivered' AND order_date >= cohort_month
    GROUP BY 1, 2, 3
)
SELECT *,
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size
           AS value_per_customer
FROM months
