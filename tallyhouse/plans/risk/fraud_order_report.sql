WITH verdicts AS (
    SELECT (j ->> 'order_id')::BIGINT AS id, (j -> 'tag_ids')::VARCHAR[] AS tags
    FROM {{valid_messages}} WHERE event_name = 'order_risk_tags'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY logged_at DESC, event_values DESC) = 1
), o AS (
    SELECT *, len(tags) >= 3 OR list_has_all(tags, ['T102', 'T412']) AS fraud
    FROM {{current_orders}} LEFT JOIN verdicts USING (id)
)
SELECT dt, city_id,
       count(*) FILTER (fraud) AS fraud_orders,
       count(DISTINCT nullif(driver_id, 0)) FILTER (fraud) AS fraud_drivers,
       count(DISTINCT user_id) FILTER (fraud) AS fraud_passengers,
       count(*) FILTER (fraud AND pay_mode IN (2, 3)) AS fraud_online_orders,
       count(*) FILTER (status IN (4, 5)) AS finished,
       coalesce(fraud_orders / nullif(finished, 0), 0) AS fraud_rate
FROM o
GROUP BY dt, city_id
