WITH trades AS (SELECT * FROM {{dated_shop_orders}} WHERE order_status = 8),
cells AS (
    SELECT *, unnest(range(30))::INT AS lag_days
    FROM (SELECT unnest((SELECT list(DISTINCT city_id) FROM shop_orders)) AS city_id, dt AS base_dt
          FROM {{reporting_days}})
)
SELECT c.city_id, base_dt, lag_days,
       count(DISTINCT b.user_id) AS base_users, count(DISTINCT u.user_id) AS retained_users,
       count(DISTINCT b.shop_id) AS base_shops, count(DISTINCT s.shop_id) AS retained_shops
FROM cells c
LEFT JOIN trades b ON b.city_id = c.city_id AND b.dt = base_dt
LEFT JOIN (SELECT DISTINCT user_id, dt FROM trades) u
    ON u.user_id = b.user_id AND u.dt = base_dt + lag_days
LEFT JOIN (SELECT DISTINCT shop_id, dt FROM trades) s
    ON s.shop_id = b.shop_id AND s.dt = base_dt + lag_days
WHERE base_dt + lag_days <= DATE '2025-01-15'
GROUP BY ALL
