WITH areas AS (SELECT f.* FROM (SELECT unnest(fences) AS f FROM cities) WHERE len(f.points) >= 3),
edges AS (
    SELECT area_id, bd_id, points[n] AS a, points[n % len(points) + 1] AS b
    FROM (SELECT *, unnest(generate_series(1, len(points))) AS n FROM areas)
), held AS (
    SELECT order_id, area_id, bd_id, area_id = min(area_id) OVER (PARTITION BY order_id) AS owned
    FROM shop_orders o
    JOIN edges ON o.lat >= least(a.lat, b.lat) AND o.lat < greatest(a.lat, b.lat)
    WHERE o.lng < a.lng + (o.lat - a.lat) * (b.lng - a.lng) / (b.lat - a.lat)
    GROUP BY order_id, area_id, bd_id
    HAVING count(*) % 2 = 1
), firsts AS (
    SELECT first(order_id ORDER BY create_time, order_id) AS order_id
    FROM shop_orders WHERE order_status = 8 GROUP BY user_id
)
SELECT dt, area_id, bd_id, count(*) AS orders,
       count(*) FILTER (order_status = 8) AS completed,
       count(*) FILTER (pay_status = 1) AS paid,
       coalesce(sum(amount) FILTER (order_status = 8), 0)::DECIMAL(20, 2) AS revenue,
       count(*) FILTER (order_id IN (SELECT order_id FROM firsts)) AS new_buyers,
       count(*) FILTER (owned) AS owned_orders
FROM held JOIN {{dated_shop_orders}} USING (order_id)
GROUP BY dt, area_id, bd_id
