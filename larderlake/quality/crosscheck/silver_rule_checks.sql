WITH o AS (SELECT * FROM {{silver_orders}}),
i AS (SELECT * FROM {{silver_order_items}}),
d AS (SELECT * FROM {{silver_delivery_logs}}),
c AS (SELECT * FROM {{silver_customers}}),
verdicts (table_name, id, holds) AS (
    SELECT 'orders', order_id, [
        order_date IS NOT NULL,
        status IN ('delivered', 'returned', 'cancelled', 'pending'),
        order_date::DATE BETWEEN _ingested_date - 365 AND _ingested_date
    ] FROM o
    UNION ALL SELECT 'order_items', item_id, [
        net_price IS NOT NULL, qty > 0, unit_price > 0, discount_pct BETWEEN 0 AND 100
    ] FROM i
    UNION ALL SELECT 'delivery_logs', delivery_id, [
        status IN ('success', 'failed', 'in_transit'),
        CASE WHEN status = 'success' THEN delivery_duration_mins IS NOT NULL END,
        delivery_duration_mins BETWEEN 0 AND 240,
        distance_km BETWEEN 0.01 AND 100
    ] FROM d
    UNION ALL SELECT 'customers', customer_id, [
        length(email) = 64 AND length(phone) = 64,
        registered_on <= _ingested_date,
        loyalty_points BETWEEN 0 AND 1000000
    ] FROM c
),
names (table_name, rules) AS (
    VALUES ('orders', ['has_time', 'known_status', 'placed_in_the_year_before_its_load']),
           ('order_items', ['has_amount', 'positive_quantity', 'positive_price',
                            'discount_within_0_and_100']),
           ('delivery_logs', ['known_status', 'success_has_both_times', 'takes_up_to_4_hours',
                              'covers_up_to_100_km']),
           ('customers', ['contact_data_masked', 'registered_by_its_load',
                          'points_within_0_and_a_million'])
),
counts AS (
    SELECT table_name, rule, count(holds[place]) AS checked_rows,
           count(*) FILTER (NOT holds[place]) AS violations,
           min(id) FILTER (NOT holds[place]) AS example_id
    FROM (SELECT table_name, unnest(rules) AS rule, generate_subscripts(rules, 1) AS place FROM names)
    LEFT JOIN verdicts USING (table_name)
    GROUP BY table_name, rule
)
SELECT *, violations / greatest(checked_rows, 1) AS violation_share,
       violations * 100 <= checked_rows AS passed
FROM counts
