WITH binds AS (
    SELECT dt, user_id, j ->> 'code' AS code, nullif(j ->> 'device_id', '') AS device
    FROM {{app_events}}
    WHERE event_name = 'bind_referral' AND user_id <> '' AND (j ->> 'code') IS NOT NULL
), trips AS (
    SELECT user_id::VARCHAR AS user_id, epoch_ms((arrive_time + 3600) * 1000)::DATE AS dt,
           row_number() OVER (PARTITION BY user_id ORDER BY arrive_time, id) AS nth
    FROM {{current_orders}} WHERE status IN (4, 5)
), bound AS (
    SELECT code, dt, count(DISTINCT user_id) AS bound_users, count(DISTINCT device) AS devices
    FROM binds GROUP BY ALL
), ordered AS (
    SELECT code, dt, count(*) AS orders, count(*) FILTER (nth = 1) AS first_orders
    FROM (SELECT DISTINCT code, user_id FROM binds) JOIN trips USING (user_id) GROUP BY ALL
)
SELECT code, dt, coalesce(bound_users, 0) AS bound_users, coalesce(devices, 0) AS devices,
       coalesce(orders, 0) AS orders, coalesce(first_orders, 0) AS first_orders
FROM bound FULL JOIN ordered USING (code, dt)
