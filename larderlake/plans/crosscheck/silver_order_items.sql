SELECT * EXCLUDE (raw_unit_price, raw_discount_pct, place)
FROM {{order_item_versions}}
WHERE place = 1
