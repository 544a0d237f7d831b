WITH p AS (
    SELECT driver_id, ping_time,
           round(lat, 4)::DECIMAL(10, 4) AS lat, round(lng, 4)::DECIMAL(10, 4) AS lng,
           DATE '2025-01-15' - epoch_ms((ping_time + 3600) * 1000)::DATE AS days_ago,
           hour(epoch_ms((ping_time + 3600) * 1000)) AS local_hour
    FROM driver_pings WHERE lat IS NOT NULL AND lng IS NOT NULL
), listed AS (
    SELECT 'night' AS kind, * FROM p WHERE days_ago BETWEEN 0 AND 15 AND local_hour IN (2, 3)
    UNION ALL
    SELECT 'day', * FROM p WHERE days_ago BETWEEN 0 AND 6 AND local_hour BETWEEN 8 AND 20
    UNION ALL
    SELECT 'last', * FROM p WHERE days_ago BETWEEN 0 AND 6
    QUALIFY max(ping_time) OVER (PARTITION BY driver_id) - ping_time <= 60000
)
SELECT driver_id, kind,
       row_number() OVER (PARTITION BY driver_id, kind ORDER BY count(*) DESC, lat, lng)::INT
           AS place_rank,
       lat, lng, count(*) AS pings
FROM listed
GROUP BY driver_id, kind, lat, lng
HAVING kind = 'last' OR count(*) > 5
QUALIFY place_rank <= 3
