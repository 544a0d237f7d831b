WITH located AS (
    SELECT event_name, sec, (j ->> 'order_id')::BIGINT AS id,
           (j ->> 'lat')::DOUBLE AS lat, (j ->> 'lng')::DOUBLE AS lng
    FROM {{app_events}}
), firsts AS (
    SELECT id, event_name, printf('%d_%.6f_%.6f', sec, lat, lng) AS place
    FROM located WHERE sec IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, event_name ORDER BY sec, lat, lng) = 1
)
SELECT id AS order_id, dt,
       max(if(event_name = 'accept_order_click', place, '')) AS accept_loc,
       max(if(event_name = 'start_ride_sliding', place, '')) AS start_loc,
       max(if(event_name = 'start_ride_sliding_arrived', place, '')) AS arrive_loc,
       max(if(event_name = 'cancel_order', place, '')) AS cancel_loc,
       dt BETWEEN DATE '2025-01-01' AND DATE '2025-01-15' AS in_serving
FROM {{current_orders}} LEFT JOIN firsts USING (id)
GROUP BY id, dt
