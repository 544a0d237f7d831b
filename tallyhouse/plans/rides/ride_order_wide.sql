WITH m AS {{messages_per_order}},
assigns AS (
    SELECT order_id,
           least(coalesce(json_array_length(j, 'driver_ids'), 0),
                 coalesce(json_array_length(j, 'distances'), 0)) AS drivers
    FROM m WHERE event_name = 'dispatch_assign_driver'
), pushed AS (
    SELECT order_id, (j ->> 'driver_id')::BIGINT AS driver_id,
           (j ->> 'distance')::BIGINT AS metres, (j ->> 'success') = '1' AS good
    FROM m WHERE event_name = 'dispatch_push_driver'
), seen AS (
    SELECT event_name, (j ->> 'order_id')::BIGINT AS order_id FROM {{app_events}}
)
SELECT id AS order_id, city_id, driver_id, status,
       (SELECT coalesce(sum(drivers), 0) FROM assigns a WHERE a.order_id = id)::BIGINT AS assigned,
       (SELECT count(*) FROM pushed p WHERE p.order_id = id) AS pushes,
       (SELECT count(*) FROM pushed p WHERE p.order_id = id AND good) AS good_pushes,
       (SELECT coalesce(min(metres), 0) FROM pushed p
        WHERE p.order_id = id AND good AND p.driver_id = o.driver_id) AS taker_distance,
       (SELECT count(*) FROM seen s
        WHERE s.order_id = id AND event_name = 'accept_order_show') AS show_events,
       (SELECT count(*) FROM seen s
        WHERE s.order_id = id AND event_name = 'accept_order_click') AS click_events,
       (local_hour BETWEEN 16 AND 20)::INT AS is_peak
FROM {{current_orders}} o
