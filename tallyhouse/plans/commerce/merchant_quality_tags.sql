WITH o AS (SELECT * FROM {{dated_shop_orders}} WHERE shop_id IS NOT NULL),
shop_days AS (
    SELECT DISTINCT shop_id, dt + unnest(range(7))::INT AS dt FROM o
)
SELECT d.dt, d.shop_id,
       count(*) FILTER (d.dt - o.dt < 7) AS orders_7d,
       count(*) FILTER (d.dt - o.dt < 7 AND order_status = -2 AND cancel_from = 'shop')
           AS merchant_cancels,
       count(*) FILTER (d.dt - o.dt < 7 AND order_status = 8 AND score <= 2) AS low_scores,
       count(*) FILTER (d.dt - o.dt < 7 AND order_status = 8 AND least(pay_time, complete_time) > 0
                        AND complete_time // 60 - pay_time // 60 > 90) AS slow_deliveries,
       count(*) FILTER (order_status = 8) AS completed_30d
FROM shop_days d JOIN o ON o.shop_id = d.shop_id AND d.dt - o.dt BETWEEN 0 AND 29
WHERE d.dt <= DATE '2025-01-15'
GROUP BY ALL
