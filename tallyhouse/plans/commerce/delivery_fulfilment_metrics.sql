WITH o AS (
    SELECT * REPLACE (coalesce(shop_id, -1) AS shop_id),
           order_status BETWEEN -3 AND -1 AND pay_status <> 0 AND refund_status <> 0 AS refunded
    FROM {{dated_shop_orders}}
)
SELECT dt, city_id, shop_id, count(*) AS orders,
       count(*) FILTER (order_status = 8) AS completed,
       count(*) FILTER (refunded) AS paid_cancels,
       count(*) FILTER (refunded AND cancel_from = 'system') AS system_cancels,
       count(*) FILTER (refunded AND cancel_from = 'shop') AS shop_cancels,
       count(*) FILTER (refunded AND cancel_from <> 'admin') - system_cancels - shop_cancels
           AS user_cancels,
       avg(if(least(pay_time, accept_time) > 0, accept_time - pay_time, 0) / 60) AS accept_minutes,
       avg(if(least(accept_time, complete_time) > 0, complete_time - accept_time, 0) / 60)
           AS delivery_minutes,
       count(*) FILTER (order_status = 8 AND least(pay_time, complete_time) > 0
                        AND complete_time <= pay_time + 2400) AS on_time,
       avg(score) FILTER (order_status = 8) AS mean_score
FROM o
GROUP BY dt, city_id, shop_id
