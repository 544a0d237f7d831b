SELECT h.landed_hour, count(*) FILTER (l.landed_hour = h.landed_hour) AS new_rows,
       count(*) AS history_rows, count(DISTINCT id) AS history_orders, max(__ts_ms) AS newest_ts_ms
FROM (SELECT DISTINCT landed_hour FROM ride_order_log) h
JOIN ride_order_log l ON l.landed_hour <= h.landed_hour
GROUP BY h.landed_hour
