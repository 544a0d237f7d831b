WITH v AS (
    SELECT *, (SELECT max(create_time) FROM {{current_orders}} o
               WHERE o.driver_id = d.driver_id AND status IN (4, 5) AND o.dt < d.dt)
                  AS last_trip_time
    FROM {{driver_days}} d WHERE vehicle_sn IS NOT NULL
)
SELECT driver_id, dt, vehicle_sn,
       CASE WHEN vehicle_status = 6 THEN city_id
            WHEN vehicle_status BETWEEN 1 AND 5 THEN depot_city_id END AS city_id,
       last_trip_time,
       (epoch(dt) - 3600 - coalesce(last_trip_time, if(claimed_time > 0, claimed_time, NULL)))
           / 3600 AS idle_hours
FROM v
