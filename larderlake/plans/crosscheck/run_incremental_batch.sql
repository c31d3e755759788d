-- Merging only the new loads must leave the same tables as reading all of bronze.
SELECT * FROM {{run_daily_batch}}
