SELECT dt, city_id, finished_orders, count(*) AS drivers,
       avg(online_secs / 3600) AS mean_online_hours
FROM (
    SELECT *, (SELECT count(*) FROM {{current_orders}} o
               WHERE o.driver_id = d.driver_id AND o.dt = d.dt AND status IN (4, 5))
                  AS finished_orders
    FROM {{driver_days}} d WHERE register_time > 0
)
GROUP BY ALL
