SELECT side, person_id, count(*) AS orders, coalesce(sum(price), 0)::DECIMAL(20, 2) AS amount,
       count(*) FILTER (pay_status = 2) AS failed_payments,
       string_agg(id, ',' ORDER BY id) AS order_ids,
       side = 'passenger'
           AND person_id NOT IN (SELECT user_id FROM {{current_users}} WHERE is_white = 1) AS remind
FROM (
    SELECT *, unnest(['passenger', 'driver']) AS side, unnest([user_id, driver_id]) AS person_id
    FROM {{current_orders}} WHERE status = 4
)
GROUP BY side, person_id
