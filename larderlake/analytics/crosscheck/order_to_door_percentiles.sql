SELECT city, hour(order_date)::INTEGER AS order_hour, count(*) AS order_count,
       list(wait ORDER BY wait)[(50 * count(*) + 99) // 100] AS p50_seconds,
       list(wait ORDER BY wait)[(90 * count(*) + 99) // 100] AS p90_seconds,
       list(wait ORDER BY wait)[(99 * count(*) + 99) // 100] AS p99_seconds,
       count(*) FILTER (wait <= 3600) / count(*) AS on_time_share
FROM {{order_waits}}
WHERE wait >= 0
GROUP BY 1, 2
