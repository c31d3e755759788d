-- The load can only peak at a pickup or at midnight; count the trips under way at each of those.
WITH trips AS (SELECT * FROM {{silver_delivery_logs}} WHERE delivery_time > pickup_time),
instants AS (
    SELECT zone, pickup_time AS instant FROM trips
    UNION
    SELECT zone, pickup_time::DATE::TIMESTAMP FROM trips
),
loads AS (
    SELECT i.zone, instant, count(*) AS under_way, count(*) FILTER (pickup_time = instant) AS started
    FROM instants AS i
    JOIN trips AS t ON t.zone IS NOT DISTINCT FROM i.zone AND pickup_time <= instant AND instant < delivery_time
    GROUP BY ALL
)
SELECT zone, instant::DATE AS pickup_date, sum(started)::BIGINT AS trip_count, max(under_way) AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_time
FROM loads
GROUP BY 1, 2
