WITH changes AS (
    SELECT *, epoch_ms((create_time + 3600) * 1000)::DATE AS dt FROM ride_order_log
    UNION ALL
    SELECT *, (strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') + INTERVAL 1 HOUR)::DATE
    FROM ride_order_log
), states AS (
    SELECT * FROM changes
    WHERE landed_hour BETWEEN dt - INTERVAL 1 HOUR AND dt + INTERVAL 23 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY dt, id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
)
SELECT dt, id AS order_id, coalesce(s.city_id, -999) AS city_id, status,
       coalesce(country_code, 'nal') AS country_code,
       coalesce(pay_amount, 0)::DECIMAL(10, 2) AS pay_amount,
       (driver_id <> 0)::INT AS is_accepted,
       (status IN (4, 5))::INT AS is_finished,
       (status = 5)::INT AS is_paid,
       CASE WHEN status = 6 AND cancel_role IN (3, 4) THEN 'system'
            WHEN status = 6 AND cancel_role = 1 AND driver_id = 0 THEN 'passenger_before'
            WHEN status = 6 AND cancel_role = 1 THEN 'passenger_after'
            WHEN status = 6 AND cancel_role = 2 AND driver_id <> 0 THEN 'driver_after'
       END AS cancel_kind,
       if(least(create_time, take_time) > 0, take_time - create_time, 0) AS take_secs,
       if(least(take_time, pickup_time) > 0, pickup_time - take_time, 0) AS pickup_secs,
       if(least(wait_time, pickup_time) > 0, pickup_time - wait_time, 0) AS wait_secs,
       if(least(pickup_time, arrive_time) > 0, arrive_time - pickup_time, 0) AS billing_secs,
       if(least(take_time, arrive_time) > 0, arrive_time - take_time, 0) AS service_secs,
       if(status = 5 AND least(arrive_time, finish_time) > 0, finish_time - arrive_time, 0)
           AS pay_secs
FROM states s LEFT JOIN cities c ON c.city_id = s.city_id
