SELECT * REPLACE (coalesce(city_id, -999) AS city_id),
       epoch_ms((create_time + 3600) * 1000)::DATE AS dt,
       hour(epoch_ms((create_time + 3600) * 1000)) AS local_hour
FROM (
    SELECT * FROM ride_order_log
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
)
WHERE city_id IS DISTINCT FROM 999001 AND driver_id <> 1
