WITH crew AS (SELECT * FROM {{driver_days}} WHERE line_id IS NOT NULL),
rides AS (
    SELECT c.dt, line_id, id, user_id, status, price,
           coalesce(nullif(lower(trim(start_name, ' ')), ''), '-') AS station
    FROM crew c LEFT JOIN {{current_orders}} o ON o.driver_id = c.driver_id AND o.dt = c.dt
), stops AS (
    SELECT dt, line_id, station, count(id) AS orders,
           count(*) FILTER (status IN (4, 5)) AS finished,
           coalesce(sum(price) FILTER (status IN (4, 5)), 0)::DECIMAL(20, 2) AS gmv,
           count(DISTINCT user_id) AS riders
    FROM (SELECT * FROM rides WHERE id IS NOT NULL
          UNION ALL SELECT * REPLACE ('ALL' AS station) FROM rides)
    GROUP BY ALL
), fleet AS (
    SELECT dt, line_id, count(*) AS drivers,
           count(*) FILTER (serv_mode = 1 AND serv_status = 1) AS on_road,
           count(*) FILTER (serv_mode = 1 AND serv_status IN (0, 2)) AS idle,
           count(*) FILTER (serv_mode = 0) AS off_duty
    FROM crew GROUP BY ALL
)
SELECT * FROM stops JOIN fleet USING (dt, line_id)
