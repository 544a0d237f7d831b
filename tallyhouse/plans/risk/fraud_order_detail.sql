WITH verdicts AS (
    SELECT dt, logged_at, (j ->> 'order_id')::BIGINT AS order_id,
           coalesce((j -> 'tag_ids')::VARCHAR[], []) AS tag_ids
    FROM (SELECT DISTINCT * FROM {{valid_messages}})
    WHERE event_name = 'order_risk_tags' AND order_id IS NOT NULL
), latest AS (
    SELECT * FROM ride_order_log
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
)
SELECT v.*, len(tag_ids) >= 3 OR list_has_all(tag_ids, ['T102', 'T412']) AS is_fraud,
       user_id, driver_id, city_id, price, distance, pay_mode,
       (arrive_time - pickup_time) * (pickup_time > 0 AND arrive_time > 0)::INT AS duration_secs
FROM verdicts v LEFT JOIN latest ON id = order_id
