WITH sales AS MATERIALIZED (
    FROM {{current_transactions}}
    WHERE affiliate_type = 'MERCHANT' AND affiliate_id IS NOT NULL AND order_status = 'SUCCESS'
), marked AS (
    SELECT first(order_no ORDER BY s.create_time, order_no)
    FROM merchant_bonuses b
    JOIN sales s ON originator_id = user_id AND s.create_time >= b.create_time
    WHERE used_amount > 0 GROUP BY bonus_id
), events AS (
    SELECT dt, affiliate_id AS merchant_id, originator_id AS person, amount, NULL AS used,
           if(order_no IN (FROM marked), 'bonus', 'plain') AS kind
    FROM sales
    UNION ALL
    SELECT (create_time + INTERVAL 1 HOUR)::DATE, merchant_id, user_id, amount, used_amount, 'draw'
    FROM merchant_bonuses
)
SELECT e.dt, city_id, level_1_id, level_2_id, level_3_id, level_4_id, level_5_id, level_6_id,
       count(*) FILTER (kind = 'draw') AS draws,
       count(DISTINCT person) FILTER (kind = 'draw') AS drawers,
       coalesce(sum(amount) FILTER (kind = 'draw'), 0)::BIGINT AS issued_amount,
       coalesce(sum(used), 0)::BIGINT AS used_amount,
       count(*) FILTER (kind = 'bonus') AS bonus_payments,
       count(DISTINCT person) FILTER (kind = 'bonus') AS bonus_buyers,
       coalesce(sum(amount) FILTER (kind = 'bonus'), 0)::BIGINT AS bonus_gmv,
       count(*) FILTER (kind = 'plain') AS plain_payments,
       count(DISTINCT person) FILTER (kind = 'plain') AS plain_buyers,
       coalesce(sum(amount) FILTER (kind = 'plain'), 0)::BIGINT AS plain_gmv,
       bonus_gmv / nullif(bonus_buyers, 0) - plain_gmv / nullif(plain_buyers, 0) AS spend_lift
FROM events e
JOIN {{merchant_chains}} c ON c.dt = e.dt AND c.merchant_id IS NOT DISTINCT FROM e.merchant_id
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
