WITH chains AS {{merchant_chains}}, payments AS (
    SELECT dt, affiliate_id AS merchant_id, order_status, amount,
           if(order_status = 'SUCCESS', originator_id, NULL) AS buyer,
           row_number() OVER (PARTITION BY buyer ORDER BY create_time, order_no) AS nth
    FROM {{current_transactions}}
    WHERE affiliate_type = 'MERCHANT' AND affiliate_id IS NOT NULL
), events AS (
    FROM payments
    UNION ALL BY NAME
    SELECT (create_time + INTERVAL 1 HOUR)::DATE AS dt, merchant_id, amount AS issued, used_amount
    FROM merchant_bonuses WHERE merchant_id IS NOT NULL
    UNION ALL BY NAME
    SELECT dt, merchant_id FROM chains WHERE user_role = 'merchant' AND dt IN {{reporting_days}}
), days AS (
    SELECT dt, merchant_id, count(order_status) AS created,
           count(*) FILTER (order_status = 'FAIL') AS failed,
           count(*) FILTER (order_status = 'PENDING') AS pending,
           count(*) FILTER (order_status = 'SUCCESS') AS paid,
           coalesce(sum(amount) FILTER (order_status = 'SUCCESS'), 0) AS gmv,
           count(DISTINCT buyer) AS buyers,
           count(DISTINCT buyer) FILTER (nth = 1) AS new_buyers,
           count(DISTINCT buyer) FILTER (nth > 1) AS returning_buyers,
           coalesce(sum(issued), 0) AS bonus_issued, coalesce(sum(used_amount), 0) AS bonus_used
    FROM events GROUP BY ALL
)
SELECT grain, date_trunc(grain, dt)::DATE AS period_start, merchant_id, city_id,
       level_1_id, level_2_id, level_3_id, level_4_id, level_5_id, level_6_id,
       coalesce(c.country_code, 'nal') AS country_code,
       sum(created)::BIGINT AS created, sum(failed)::BIGINT AS failed,
       sum(pending)::BIGINT AS pending, sum(paid)::BIGINT AS paid, sum(gmv)::BIGINT AS gmv,
       sum(buyers)::BIGINT AS buyers, sum(new_buyers)::BIGINT AS new_buyers,
       sum(returning_buyers)::BIGINT AS returning_buyers,
       sum(bonus_issued)::BIGINT AS bonus_issued, sum(bonus_used)::BIGINT AS bonus_used
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM days)
JOIN chains USING (dt, merchant_id)
LEFT JOIN cities c USING (city_id)
GROUP BY ALL
