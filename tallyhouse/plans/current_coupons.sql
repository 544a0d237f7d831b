SELECT min(m.dt) OVER (PARTITION BY j ->> 'coupon_id') AS dt,
       (j ->> 'city_id')::BIGINT AS city_id, (j ->> 'amount')::DECIMAL(20, 2) AS amount,
       j ->> 'status' AS status
FROM {{valid_messages}} m
WHERE event_name = 'coupon_change' AND (j ->> 'coupon_id') IS NOT NULL
  AND city_id IS NOT NULL AND amount IS NOT NULL AND status IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY j ->> 'coupon_id' ORDER BY logged_at DESC, event_values DESC) = 1
