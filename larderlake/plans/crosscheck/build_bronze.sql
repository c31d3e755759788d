SELECT table_name, _ingested_date, _source_file, count(*) AS row_count
FROM (SELECT * FROM {{loaded_keys}} UNION ALL SELECT * FROM {{waiting_keys}})
GROUP BY ALL
