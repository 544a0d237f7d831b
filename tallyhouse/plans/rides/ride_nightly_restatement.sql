WITH landed AS (SELECT *, (landed_hour + INTERVAL 1 HOUR)::DATE AS landed_dt FROM ride_order_log),
nights AS (SELECT DISTINCT landed_dt AS load_dt FROM landed),
known AS (
    SELECT * REPLACE (coalesce(city_id, -999) AS city_id),
           epoch_ms((create_time + 3600) * 1000)::DATE AS dt
    FROM nights JOIN landed ON landed_dt <= load_dt
    QUALIFY 1 = row_number() OVER (
        PARTITION BY load_dt, id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC)
), counted AS (SELECT * FROM known WHERE city_id <> 999001 AND driver_id <> 1),
reports AS (
    SELECT load_dt, dt, city_id, count(id) AS orders,
           count(*) FILTER (status IN (4, 5)) AS finished,
           coalesce(sum(price) FILTER (status IN (4, 5)), 0)::DECIMAL(20, 2) AS gmv,
           coalesce(sum(pay_amount) FILTER (status = 5), 0)::DECIMAL(20, 2) AS paid_amount
    FROM nights CROSS JOIN (SELECT DISTINCT dt, city_id FROM counted)
    LEFT JOIN counted USING (load_dt, dt, city_id)
    GROUP BY ALL
)
SELECT * FROM reports
QUALIFY [orders, finished, gmv, paid_amount]
    <> lag([orders, finished, gmv, paid_amount], 1, [0, 0, 0, 0])
    OVER (PARTITION BY dt, city_id ORDER BY load_dt)
