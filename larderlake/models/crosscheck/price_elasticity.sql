WITH lines AS (
    SELECT category, product_id, unit_price::DECIMAL(20, 2) * (100 - discount_pct) AS paid,
           ln(paid / 100) AS x, ln(qty) AS y
    FROM {{sold_lines}}
    WHERE product_id IS NOT NULL AND category IS NOT NULL AND qty > 0 AND unit_price > 0
      AND discount_pct >= 0 AND discount_pct < 100
),
centred AS (
    SELECT category, product_id, x - avg(x) OVER product AS dx, y - avg(y) OVER product AS dy,
           paid <> min(paid) OVER product AS repriced
    FROM lines
    WINDOW product AS (PARTITION BY category, product_id)
)
SELECT category, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
       CASE WHEN bool_or(repriced) THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred
GROUP BY category
