WITH o AS (
    SELECT *, order_status = 8 AS done,
           order_status IN (-1, -2, -3) AND pay_status <> 0 AND refund_status <> 0 AS refunded,
           min(dt) FILTER (order_status = 8) OVER (PARTITION BY user_id) AS first_dt
    FROM {{dated_shop_orders}}
), usual AS (
    SELECT d.dt, round(count(order_id) * 0.25)::BIGINT AS orders_baseline,
           round(count(*) FILTER (done) * 0.25)::BIGINT AS completed_baseline,
           round(count(DISTINCT shop_id) FILTER (done) * 0.25)::BIGINT AS shops_baseline
    FROM (SELECT DISTINCT dt FROM o) d LEFT JOIN o ON d.dt - o.dt IN (7, 14, 21, 28)
    GROUP BY d.dt
), own AS (
    SELECT dt, count(*) AS orders, count(DISTINCT user_id) AS ordering_users,
           count(DISTINCT shop_id) AS ordering_shops, count(*) FILTER (done) AS completed,
           count(DISTINCT user_id) FILTER (done) AS completed_users,
           count(DISTINCT shop_id) FILTER (done) AS completed_shops,
           count(DISTINCT user_id) FILTER (first_dt = dt) AS first_buyers,
           sum(if(done, amount, 0))::DECIMAL(20, 2) AS gmv,
           coalesce(sum(coupon_amount) FILTER (done), 0)::DECIMAL(20, 2) AS subsidy,
           count(*) FILTER (refunded AND cancel_from = 'shop') AS shop_cancels,
           count(*) FILTER (
               refunded AND coalesce(cancel_from, '') NOT IN ('shop', 'system', 'admin'))
               AS user_cancels
    FROM o GROUP BY dt
)
SELECT *, completed / orders AS completion_rate,
       coalesce(subsidy / nullif(gmv, 0), 0) AS subsidy_rate
FROM own JOIN usual USING (dt)
