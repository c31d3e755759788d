SELECT table_name, _source_file, count(*) AS row_count, count(*) - count(record_id) AS null_key_rows
FROM {{waiting_keys}}
GROUP BY ALL
