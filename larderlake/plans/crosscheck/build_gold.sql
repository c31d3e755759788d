SELECT table_name, row_count, coalesce(total, 0)::DECIMAL(28, 2) AS control_total
FROM (
    SELECT 'daily_revenue_by_city', count(*), sum(total_revenue) FROM {{daily_revenue_by_city}}
    UNION ALL
    SELECT 'product_return_summary', count(*), sum(return_count::DECIMAL(28, 2)) FROM {{product_return_summary}}
    UNION ALL
    SELECT 'delivery_zone_performance', count(*), sum(total_attempts::DECIMAL(28, 2)) FROM {{delivery_zone_performance}}
    UNION ALL
    SELECT 'customer_summary', count(*), sum(total_spend) FROM {{customer_summary}}
) AS figures (table_name, row_count, total)
