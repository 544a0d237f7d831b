WITH p AS (
    SELECT *, date_trunc(grain, dt)::DATE AS period_start,
           date_trunc(grain, min(dt) OVER (PARTITION BY user_id)) = period_start AS is_new
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {{dated_shop_orders}})
    WHERE order_status = 8
)
SELECT grain, period_start, coalesce(p.city_id, -10000) AS city_id,
       count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (is_new) AS new_buyers,
       buyers - new_buyers AS returning_buyers,
       count(*) AS orders, count(*) FILTER (is_new) AS new_buyer_orders,
       sum(amount)::DECIMAL(20, 2) AS revenue,
       sum(if(is_new, amount, 0))::DECIMAL(20, 2) AS new_buyer_revenue
FROM p
GROUP BY grain, period_start, ROLLUP (p.city_id)
