SELECT (CASE WHEN wait >= 0 THEN least(wait // 1800 * 30, 180) END)::INTEGER AS wait_band, had_failure,
       count(*) AS order_count, count(*) FILTER (status = 'returned') AS returned_orders,
       returned_orders / order_count AS return_rate,
       coalesce(sum(order_total) FILTER (status = 'returned'), 0)::DECIMAL(21, 2) AS returned_value
FROM {{order_waits}}
WHERE status IN ('delivered', 'returned')
GROUP BY 1, 2
