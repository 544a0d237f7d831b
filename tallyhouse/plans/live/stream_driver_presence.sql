WITH d AS (
    SELECT driver_id, arg_max(city_id, dt) AS city, arg_max(serv_type, dt) AS service
    FROM driver_snapshots GROUP BY driver_id
)
SELECT ping_time // 600 * 600 AS bucket_start, coalesce(city, 0) AS city_id,
       coalesce(service, 0) AS serv_type,
       count(DISTINCT driver_id) AS online_drivers,
       count(DISTINCT driver_id) FILTER (order_id = 0 OR order_id IS NULL) AS free_drivers
FROM driver_pings LEFT JOIN d USING (driver_id)
WHERE serv_mode IS DISTINCT FROM 0
GROUP BY ALL
