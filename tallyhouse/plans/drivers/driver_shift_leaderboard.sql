WITH switches AS (
    SELECT DISTINCT driver_id, ping_time, serv_mode, epoch_ms((ping_time + 3600) * 1000)::DATE AS dt
    FROM driver_pings WHERE serv_mode IN (0, 1)
), spans AS (
    SELECT driver_id, dt,
           CASE WHEN serv_mode = 0 OR lead(serv_mode) OVER w = 1 THEN 0
                WHEN lead(serv_mode) OVER w = 0 THEN lead(ping_time) OVER w - ping_time
                ELSE 86399 - (ping_time + 3600) % 86400 END AS secs
    FROM switches
    WINDOW w AS (PARTITION BY driver_id, dt ORDER BY ping_time, serv_mode)
), shifts AS (
    SELECT driver_id, dt,
           coalesce((SELECT min(city_id) FROM driver_snapshots d
                     WHERE d.driver_id = s.driver_id AND d.dt = s.dt), -999) AS city_id,
           (sum((secs + 18) // 36)::BIGINT * 0.01)::DECIMAL(10, 2) AS work_hours,
           (SELECT coalesce(sum(driver_price), 0) FROM {{current_orders}} o
            WHERE o.driver_id = s.driver_id AND o.dt = s.dt AND status = 5)::DECIMAL(20, 2)
               AS earnings
    FROM spans s GROUP BY driver_id, dt
)
SELECT *, row_number() OVER (PARTITION BY dt, city_id ORDER BY earnings DESC, driver_id)::INT
              AS city_rank
FROM shifts
