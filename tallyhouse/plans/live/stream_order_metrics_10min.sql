WITH o AS (
    SELECT * REPLACE (coalesce(city_id, -999) AS city_id) FROM ride_order_log
    WHERE __ts_ms - create_time * 1000 <= 7200000
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
), m AS (
    SELECT *, 'create' AS kind, create_time AS sec FROM o
    UNION ALL SELECT *, 'take', take_time FROM o WHERE driver_id > 0
    UNION ALL SELECT *, 'pickup', pickup_time FROM o
    UNION ALL SELECT *, 'arrive', arrive_time FROM o WHERE status IN (4, 5)
    UNION ALL SELECT *, 'cancel', cancel_time FROM o WHERE status = 6
)
SELECT sec // 600 * 600 AS bucket_start, coalesce(m.city_id, 0) AS city_id,
       coalesce(m.serv_type, -1) AS serv_type,
       count(*) FILTER (kind = 'create') AS orders,
       count(DISTINCT user_id) FILTER (kind = 'create') AS users,
       count(*) FILTER (kind = 'create' AND status IN (4, 5)) AS created_finished,
       count(*) FILTER (kind = 'take') AS accepted,
       coalesce(avg(greatest(sec - create_time, 0)) FILTER (kind = 'take'), 0) AS mean_take_secs,
       count(*) FILTER (kind = 'pickup') AS picked_up,
       coalesce(avg(greatest(sec - take_time, 0)) FILTER (kind = 'pickup'), 0) AS mean_pickup_secs,
       count(*) FILTER (kind = 'arrive') AS finished,
       count(*) FILTER (kind = 'cancel') AS cancelled
FROM m
WHERE sec > 0
GROUP BY bucket_start, CUBE (m.city_id, m.serv_type)
