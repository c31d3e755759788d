SELECT DISTINCT * EXCLUDE (_ingested_date, _source_file) FROM raw_orders
