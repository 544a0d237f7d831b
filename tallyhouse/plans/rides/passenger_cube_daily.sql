WITH o AS (
    SELECT o.*, o.dt = u.register_dt AS is_new,
           min(o.dt) FILTER (status IN (4, 5)) OVER (PARTITION BY o.user_id) AS first_dt
    FROM {{current_orders}} o LEFT JOIN {{current_users}} u ON u.user_id = o.user_id
)
SELECT dt, coalesce(o.city_id, -10000) AS city_id, coalesce(o.serv_type, -10000) AS serv_type,
       count(DISTINCT user_id) AS ordering_users,
       count(DISTINCT user_id) FILTER (status IN (4, 5)) AS finishing_users,
       count(DISTINCT user_id) FILTER (status IN (4, 5) AND dt = first_dt) AS first_finish_users,
       count(DISTINCT user_id) FILTER (pay_status = 1 AND status <> 6) AS paying_users,
       count(DISTINCT user_id) FILTER (pay_status = 1 AND status <> 6 AND pay_mode IN (2, 3))
           AS online_paying_users,
       count(*) FILTER (is_new) AS new_user_orders,
       coalesce(sum(price) FILTER (is_new AND status IN (4, 5)), 0)::DECIMAL(20, 2) AS new_user_gmv
FROM o
GROUP BY dt, CUBE (o.city_id, o.serv_type)
