WITH entries AS (
    SELECT *, 'coupon' AS kind FROM {{current_coupons}}
    UNION ALL
    SELECT dt, city_id, amount, NULL, if(coupon_amount > 0, 'promo', 'plain')
    FROM {{dated_shop_orders}} WHERE order_status = 8
), summed AS (
    SELECT dt, city_id, count(status) AS coupons,
           sum(if(kind = 'coupon', amount, 0))::DECIMAL(20, 2) AS issued_amount,
           sum(if(status = 'USED', amount, 0))::DECIMAL(20, 2) AS used_amount,
           sum(if(status = 'EXPIRED', amount, 0))::DECIMAL(20, 2) AS expired_amount,
           sum(if(status = 'INVALID', amount, 0))::DECIMAL(20, 2) AS invalid_amount,
           coalesce(used_amount::DOUBLE / nullif(issued_amount, 0), 0) AS usage_rate,
           count(*) FILTER (kind = 'promo') AS promo_orders,
           count(*) FILTER (kind = 'plain') AS plain_orders,
           (100 * (sum(amount) FILTER (kind = 'promo') * plain_orders
                   - sum(amount) FILTER (kind = 'plain') * promo_orders))::HUGEINT AS cents,
           promo_orders * plain_orders AS pairs
    FROM entries GROUP BY dt, city_id
)
SELECT * EXCLUDE (cents, pairs),
       ((sign(cents) * ((2 * abs(cents) + pairs) // nullif(2 * pairs, 0)))::BIGINT * 0.01)
           ::DECIMAL(20, 2) AS spend_lift
FROM summed
