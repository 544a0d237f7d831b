WITH trade AS (
    SELECT *, date_trunc(grain, dt)::DATE AS period_start,
           row_number() OVER (PARTITION BY grain, user_id ORDER BY create_time, order_id) = 1
               AS new_user,
           min(period_start) OVER (PARTITION BY grain, shop_id) = period_start AS new_shop
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM {{dated_shop_orders}})
    WHERE order_status = 8
), cells AS (
    SELECT *, (period_start - if(grain = 'week', to_weeks(age), to_months(age)))::DATE AS base_start
    FROM (SELECT DISTINCT grain, period_start, city_id,
                 unnest(range(if(grain = 'week', 12, 11)))::INT AS age FROM trade)
), earlier AS (
    SELECT c.*, user_id, shop_id, new_user, new_shop,
           EXISTS (FROM trade n WHERE n.grain = c.grain AND n.period_start = c.period_start
                   AND n.user_id = b.user_id) AS user_back,
           EXISTS (FROM trade n WHERE n.grain = c.grain AND n.period_start = c.period_start
                   AND n.shop_id = b.shop_id) AS shop_back
    FROM cells c LEFT JOIN trade b
        ON b.grain = c.grain AND b.period_start = c.base_start AND b.city_id = c.city_id
)
SELECT grain, period_start, city_id, age, base_start,
       count(DISTINCT user_id) FILTER (user_back) AS retained_users,
       count(DISTINCT user_id) FILTER (user_back AND new_user) AS retained_new_users,
       count(DISTINCT shop_id) FILTER (shop_back) AS retained_shops,
       count(DISTINCT shop_id) FILTER (shop_back AND new_shop) AS retained_new_shops
FROM earlier
GROUP BY ALL
