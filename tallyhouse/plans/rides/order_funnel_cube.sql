WITH o AS (
    SELECT *,
           id IN (SELECT order_id FROM {{messages_per_order}}
                  WHERE event_name = 'dispatch_push_driver') AS was_pushed,
           id IN (SELECT (j ->> 'order_id')::BIGINT FROM {{app_events}}
                  WHERE event_name = 'accept_order_show') AS was_shown,
           CASE WHEN status <> 6 THEN NULL WHEN driver_id = 0 THEN 'unaccepted'
                WHEN wait_time > 0 THEN 'at pickup' ELSE 'en route' END AS cancelled
    FROM {{current_orders}}
)
SELECT dt, coalesce(o.city_id, -10000) AS city_id, coalesce(o.serv_type, -10000) AS serv_type,
       coalesce(o.driver_serv_type, -10000) AS driver_serv_type,
       count(*) AS created,
       count(*) FILTER (was_pushed) AS broadcast,
       count(*) FILTER (was_shown) AS shown,
       count(*) FILTER (driver_id <> 0) AS accepted,
       count(*) FILTER (status IN (4, 5)) AS finished,
       count(*) FILTER (status = 5) AS paid,
       count(*) FILTER (cancel_role = 1 AND cancelled = 'unaccepted') AS user_cancel_unaccepted,
       count(*) FILTER (cancel_role = 1 AND cancelled = 'en route') AS user_cancel_en_route,
       count(*) FILTER (cancel_role = 1 AND cancelled = 'at pickup') AS user_cancel_at_pickup,
       count(*) FILTER (cancel_role = 2 AND cancelled = 'en route') AS driver_cancel_en_route,
       count(*) FILTER (cancel_role = 2 AND cancelled = 'at pickup') AS driver_cancel_at_pickup,
       finished / created AS finish_rate
FROM o
GROUP BY dt, CUBE (o.city_id, o.serv_type, o.driver_serv_type)
