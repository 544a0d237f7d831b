WITH u AS (
    SELECT u.user_id, max(o.dt) AS last_order_dt, count(o.id) AS orders,
           count(*) FILTER (status IN (4, 5)) AS finished,
           count(*) FILTER (o.dt >= DATE '2025-01-09') AS last_7,
           count(*) FILTER (o.dt >= DATE '2025-01-02') AS last_14
    FROM {{current_users}} u
    LEFT JOIN {{current_orders}} o ON o.user_id = u.user_id AND o.dt <= DATE '2025-01-15'
    WHERE register_dt <= DATE '2025-01-15'
    GROUP BY u.user_id
)
SELECT user_id, 'never_ordered' AS segment, last_order_dt FROM u WHERE orders = 0
UNION ALL SELECT user_id, 'never_finished', last_order_dt FROM u WHERE orders > 0 AND finished = 0
UNION ALL SELECT user_id, 'silent_7d', last_order_dt FROM u WHERE finished > 0 AND last_7 = 0
UNION ALL SELECT user_id, 'silent_14d', last_order_dt FROM u WHERE finished > 0 AND last_14 = 0
