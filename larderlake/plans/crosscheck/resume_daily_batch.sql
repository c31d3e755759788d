-- Stopping and resuming leaves no trace.
SELECT * FROM {{run_daily_batch}}
