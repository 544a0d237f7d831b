WITH delivered AS (
    SELECT 'driver_snapshots' AS table_name, dt FROM driver_snapshots
    UNION ALL SELECT 'wallet_records', (update_time + INTERVAL 1 HOUR)::DATE FROM wallet_records
    UNION ALL SELECT 'ride_order_log', (landed_hour + INTERVAL 1 HOUR)::DATE FROM ride_order_log
), counted AS (
    SELECT e.table_name, e.dt, count(*) FILTER (d.dt = e.dt) AS row_count,
           count(*) FILTER (d.dt = e.dt - 7) AS baseline_count
    FROM (SELECT dt, unnest(['driver_snapshots', 'wallet_records', 'ride_order_log']) AS table_name
          FROM {{reporting_days}} WHERE dt >= DATE '2024-12-02') e
    LEFT JOIN delivered d ON d.table_name = e.table_name AND dayofweek(d.dt) = dayofweek(e.dt)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN row_count = 0 THEN NULL WHEN row_count >= baseline_count THEN 0
            ELSE (baseline_count - row_count) / row_count END AS drop_ratio,
       CASE WHEN row_count = 0 OR baseline_count = 0 OR 100 * baseline_count > 145 * row_count
            THEN 'stop'
            WHEN 100 * baseline_count > 110 * row_count THEN 'warn' ELSE 'ok' END AS verdict
FROM counted
