WITH daily AS (
    SELECT dt, city_id, count(*) AS placed, count(*) FILTER (order_status = 8) AS completed,
           sum(if(order_status = 8, amount, 0)) AS revenue
    FROM {{dated_shop_orders}} GROUP BY ALL
), metrics AS (
    SELECT dt, city_id, unnest(['orders', 'completed', 'revenue']) AS metric,
           unnest([placed, completed, revenue])::DECIMAL(20, 2) AS amount,
           unnest(['rate', 'number', 'rate']) AS rule_kind,
           unnest([0.5, 3, 0.25])::DECIMAL(10, 2) AS rule_limit
    FROM daily
)
SELECT m.dt, m.city_id, m.metric, m.amount AS observed, p.amount AS baseline,
       m.rule_kind, m.rule_limit,
       baseline - observed > m.rule_limit * if(m.rule_kind = 'rate', observed, 1) AS violated
FROM metrics m JOIN metrics p ON p.city_id = m.city_id AND p.metric = m.metric AND p.dt = m.dt - 7
