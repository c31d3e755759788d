SELECT order_id, o.customer_id, order_date, o.city, order_total, version_no, h.city AS home_city
FROM {{silver_orders}} AS o
LEFT JOIN {{customer_history}} AS h
       ON h.customer_id = o.customer_id
      AND order_date::DATE >= valid_from AND order_date::DATE < coalesce(valid_to, DATE 'infinity')
