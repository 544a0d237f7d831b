WITH pushes AS (
    SELECT dt, (j ->> 'driver_id')::BIGINT AS driver_id, order_id,
           bool_or((j ->> 'success') = '1') AS arrived, min((j ->> 'distance')::BIGINT) AS metres
    FROM {{messages_per_order}} WHERE event_name = 'dispatch_push_driver' GROUP BY ALL
), steps AS (
    SELECT dt, driver_id, order_id, 'pushed' AS step, metres FROM pushes
    UNION SELECT dt, driver_id, order_id, 'delivered', NULL FROM pushes WHERE arrived
    UNION SELECT dt, try_cast(user_id AS BIGINT), (j ->> 'order_id')::BIGINT, event_name, NULL
          FROM {{app_events}}
          WHERE app_name = 'driver' AND try_cast(user_id AS BIGINT)::VARCHAR = user_id
            AND event_name IN ('accept_order_show', 'accept_order_click')
    UNION SELECT epoch_ms((take_time + 3600) * 1000)::DATE, driver_id, id,
                 if(status IN (4, 5), 'finished', 'unfinished'), NULL
          FROM {{current_orders}} WHERE take_time > 0
)
SELECT dt, driver_id,
       count(*) FILTER (step = 'pushed') AS pushed,
       count(*) FILTER (step = 'delivered') AS delivered,
       count(*) FILTER (step = 'accept_order_show') AS shown,
       count(*) FILTER (step = 'accept_order_click') AS clicked,
       count(*) FILTER (step IN ('finished', 'unfinished')) AS won,
       count(*) FILTER (step = 'finished') AS finished,
       avg(metres) AS mean_metres,
       coalesce(len(list_intersect(list(order_id) FILTER (step = 'accept_order_show'),
                                   list(order_id) FILTER (step = 'accept_order_click')))
                / nullif(shown, 0), 0) AS click_rate,
       coalesce(len(list_intersect(list(order_id) FILTER (step = 'pushed'),
                                   list(order_id) FILTER (step IN ('finished', 'unfinished'))))
                / nullif(pushed, 0), 0) AS win_rate
FROM steps
WHERE driver_id > 1 AND order_id IS NOT NULL
GROUP BY dt, driver_id
