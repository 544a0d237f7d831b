WITH positions AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ping_time, lat, lng) AS nth
    FROM (SELECT DISTINCT order_id, ping_time, lat, lng FROM driver_pings)
    WHERE lat IS NOT NULL AND lng IS NOT NULL AND order_id <> 0
      AND order_id IN (SELECT id FROM {{current_orders}})
)
SELECT order_id, rpad(reverse(order_id::VARCHAR), 16, '0') AS row_key,
       least(count(*), 9999) AS points, count(*) AS total_points,
       string_agg(printf('%d_%.6f_%.6f', ping_time, lat::DOUBLE, lng::DOUBLE), ',' ORDER BY nth)
           FILTER (nth <= 9999) AS track
FROM positions
GROUP BY order_id
