WITH o AS (SELECT * FROM {{current_orders}}),
profile AS (
    SELECT driver_id, last(city_id ORDER BY dt) AS city_id,
           last(serv_type ORDER BY dt) AS serv_type,
           last(signup_channel ORDER BY dt) AS signup_channel,
           sum(online_secs) / 3600 AS online_hours
    FROM {{driver_days}} GROUP BY driver_id
), runs AS (
    SELECT driver_id, count(DISTINCT dt) AS run_days
    FROM (SELECT *, dt - dense_rank() OVER (PARTITION BY driver_id ORDER BY dt)::INT AS run
          FROM o WHERE status IN (4, 5))
    GROUP BY driver_id, run
), fined AS (
    SELECT (j ->> 'driver_id')::BIGINT AS driver_id, (j ->> 'amount')::DECIMAL(20, 2) AS amount
    FROM (SELECT DISTINCT * FROM {{valid_messages}})
    WHERE event_name = 'driver_adjustment' AND (j ->> 'amount_reason') = '14'
)
SELECT p.*,
       min(dt) FILTER (status IN (4, 5)) AS first_trip_dt,
       max(dt) FILTER (status IN (4, 5)) AS last_trip_dt,
       count(*) FILTER (status IN (4, 5)) AS trips,
       count(*) FILTER (status = 6 AND cancel_role = 2) AS cancels,
       coalesce(sum(driver_price) FILTER (status = 5), 0)::DECIMAL(20, 2) AS earnings,
       count(DISTINCT dt) FILTER (status IN (4, 5))::INT AS active_days,
       (SELECT coalesce(max(run_days), 0) FROM runs r WHERE r.driver_id = p.driver_id)::INT
           AS longest_streak,
       (SELECT count(amount) FROM fined f WHERE f.driver_id = p.driver_id) AS fines,
       (SELECT coalesce(sum(amount), 0) FROM fined f
        WHERE f.driver_id = p.driver_id)::DECIMAL(20, 2) AS fined_amount
FROM profile p LEFT JOIN o ON o.driver_id = p.driver_id
GROUP BY p.driver_id, p.city_id, p.serv_type, signup_channel, online_hours
