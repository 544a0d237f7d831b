WITH w AS (
    SELECT d.dt, d.driver_id, d.city_id, d.serv_type, len(good) > 0 AS was_online,
           online_secs - on_order_secs AS free,
           count(o.id) AS taken,
           count(*) FILTER (status IN (4, 5)) AS trips,
           sum(if(least(take_time, arrive_time) > 0, arrive_time - take_time, 0)
               + if(least(take_time, cancel_time) > 0, cancel_time - take_time, 0)) AS busy,
           sum(if(least(pickup_time, arrive_time) > 0, arrive_time - pickup_time, 0)) AS billed
    FROM {{driver_days}} d
    LEFT JOIN {{current_orders}} o ON o.driver_id = d.driver_id AND o.dt = d.dt
    GROUP BY ALL
)
SELECT dt, coalesce(w.city_id, -10000) AS city_id, coalesce(w.serv_type, -10000) AS serv_type,
       count(*) FILTER (was_online) AS online_drivers,
       count(*) FILTER (taken > 0) AS accepting_drivers,
       count(*) FILTER (trips > 0) AS finishing_drivers,
       sum(trips)::BIGINT AS finished_orders,
       coalesce(sum(busy + free) FILTER (trips > 0), 0)::BIGINT AS online_secs,
       coalesce(sum(billed) FILTER (trips > 0) / nullif(online_secs, 0), 0) AS billed_share,
       coalesce(finished_orders / nullif(finishing_drivers, 0), 0) AS orders_per_driver
FROM w
GROUP BY dt, CUBE (w.city_id, w.serv_type)
