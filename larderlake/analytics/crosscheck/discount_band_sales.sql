SELECT category,
       CASE WHEN discount_pct = 0 THEN 'none'
            WHEN discount_pct > 0 AND discount_pct <= 10 THEN 'low'
            WHEN discount_pct > 10 AND discount_pct <= 25 THEN 'medium'
            WHEN discount_pct > 25 AND discount_pct <= 100 THEN 'high'
            ELSE 'invalid' END AS band,
       count(*) AS line_count, coalesce(sum(qty), 0)::BIGINT AS units,
       coalesce(sum(net_price), 0)::DECIMAL(21, 2) AS revenue,
       coalesce(sum(discount_amount), 0)::DECIMAL(21, 2) AS discount, avg(qty) AS avg_qty,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS revenue_share
FROM {{sold_lines}}
GROUP BY 1, 2
