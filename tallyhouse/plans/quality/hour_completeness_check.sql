WITH arrivals AS (
    SELECT 'ride_order_log' AS feed, landed_hour + INTERVAL 1 HOUR AS arrived FROM ride_order_log
    UNION ALL SELECT 'server_log', logged_at + INTERVAL 1 HOUR FROM server_log
    UNION ALL SELECT 'app_uploads', received_at + INTERVAL 1 HOUR FROM app_uploads
    UNION ALL SELECT 'driver_pings', epoch_ms((ping_time + 3600) * 1000) FROM driver_pings
), expected AS (
    SELECT *, unnest(range(24))::INT AS hr
    FROM (SELECT dt, unnest(['ride_order_log', 'server_log', 'app_uploads', 'driver_pings']) AS feed
          FROM {{reporting_days}})
), hourly AS (
    SELECT e.feed, dt, hr, count(arrived) AS n
    FROM expected e
    LEFT JOIN arrivals a ON a.feed = e.feed AND arrived::DATE = dt AND hour(arrived) = hr
    GROUP BY ALL
)
SELECT feed, dt, sum(n)::BIGINT AS row_count, count(*) FILTER (n > 0)::INT AS hours_present,
       coalesce(list(hr ORDER BY hr) FILTER (n = 0), []) AS missing_hours, min(n) > 0 AS complete
FROM hourly
GROUP BY feed, dt
