WITH p AS (SELECT *, epoch_ms((ping_time + 3600) * 1000)::DATE AS ping_dt FROM driver_pings)
SELECT ping_dt + 1 AS dt, driver_id, ping_time AS last_ping_time, lat, lng
FROM p
WHERE ping_dt < DATE '2025-01-15'
  AND NOT EXISTS (SELECT 1 FROM p n WHERE n.driver_id = p.driver_id AND n.ping_dt = p.ping_dt + 1)
QUALIFY row_number() OVER (
    PARTITION BY driver_id, ping_dt
    ORDER BY ping_time DESC, lat DESC NULLS LAST, lng DESC NULLS LAST) = 1
