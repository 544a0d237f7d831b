WITH legs AS (
    SELECT user_id, dt, if(order_status = 'SUCCESS', amount, NULL) AS paid
    FROM {{transaction_legs}} WHERE dt <= DATE '2025-01-15'
)
SELECT user_id, user_role,
       (min(dt) - register_dt)::INT AS days_to_first,
       (max(dt) - min(dt))::INT AS days_first_to_last,
       (DATE '2025-01-15' - max(dt))::INT AS days_since_last,
       count(paid) FILTER (dt = DATE '2025-01-15') AS count_day,
       coalesce(sum(paid) FILTER (dt = DATE '2025-01-15'), 0)::BIGINT AS amount_day,
       count(paid) FILTER (dt >= DATE '2025-01-13') AS count_week,
       coalesce(sum(paid) FILTER (dt >= DATE '2025-01-13'), 0)::BIGINT AS amount_week,
       count(paid) FILTER (dt >= DATE '2025-01-01') AS count_month,
       coalesce(sum(paid) FILTER (dt >= DATE '2025-01-01'), 0)::BIGINT AS amount_month,
       count(paid) FILTER (dt >= DATE '2025-01-09') AS count_7d,
       coalesce(sum(paid) FILTER (dt >= DATE '2025-01-09'), 0)::BIGINT AS amount_7d,
       count(paid) FILTER (dt >= DATE '2024-12-17') AS count_30d,
       coalesce(sum(paid) FILTER (dt >= DATE '2024-12-17'), 0)::BIGINT AS amount_30d
FROM {{current_users}} LEFT JOIN legs USING (user_id)
WHERE user_role <> 'merchant'
GROUP BY user_id, user_role, register_dt
