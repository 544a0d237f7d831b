WITH trips AS (
    SELECT *, first(dt) OVER career AS first_dt FROM {{current_orders}}
    WHERE status IN (4, 5) AND driver_id <> 0
    WINDOW career AS (PARTITION BY driver_id ORDER BY create_time, id)
    QUALIFY (city_id, driver_serv_type) = first((city_id, driver_serv_type)) OVER career
), aged AS (
    SELECT *, date_trunc(grain, first_dt)::DATE AS cohort_start,
           date_sub(grain, cohort_start, date_trunc(grain, dt)::DATE)::INT AS age
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain, unnest([30, 12, 6]) AS horizon
          FROM trips)
)
SELECT grain, cohort_start, age, coalesce(a.city_id, -10000) AS city_id,
       coalesce(a.driver_serv_type, -10000) AS driver_serv_type,
       count(DISTINCT driver_id) AS drivers, count(*) AS orders,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS gmv,
       coalesce(sum(a.distance), 0)::BIGINT AS distance
FROM aged a
WHERE age <= horizon
GROUP BY grain, cohort_start, age, CUBE (a.city_id, a.driver_serv_type)
