SELECT user_id,
       first(id ORDER BY create_time, id) AS first_order_id,
       last(id ORDER BY create_time, id) AS last_order_id,
       first(id ORDER BY create_time, id) FILTER (status IN (4, 5)) AS first_finish_id,
       first(city_id ORDER BY create_time, id) FILTER (status IN (4, 5)) AS first_finish_city_id,
       min(dt) FILTER (status IN (4, 5)) AS first_finish_dt,
       last(id ORDER BY create_time, id) FILTER (status IN (4, 5)) AS last_finish_id,
       max(dt) FILTER (status IN (4, 5)) AS last_finish_dt,
       first(id ORDER BY create_time, id) FILTER (status = 5) AS first_paid_id,
       count(*) AS orders,
       count(*) FILTER (status IN (4, 5)) AS finished,
       coalesce(sum(price) FILTER (status IN (4, 5)), 0)::DECIMAL(20, 2) AS gmv
FROM {{current_orders}}
GROUP BY user_id
