WITH trips AS (
    SELECT *, if(side = 'driver', driver_id, user_id) AS person,
           date_trunc(grain, dt)::DATE AS period_start
    FROM {{current_orders}},
         (VALUES ('driver', 'week'), ('driver', 'month'), ('passenger', 'month')) v (side, grain)
    WHERE status IN (4, 5) AND (side = 'passenger' OR driver_id <> 0)
), members AS (
    SELECT DISTINCT side, grain, person, city_id, driver_serv_type, period_start AS cohort_start
    FROM trips
), aged AS (
    SELECT *, date_diff(grain, cohort_start, period_start)::INT AS age
    FROM members JOIN trips USING (side, grain, person, city_id, driver_serv_type)
    WHERE age BETWEEN 0 AND if(grain = 'week', 12, 6)
)
SELECT side, grain, cohort_start, age, coalesce(a.city_id, -10000) AS city_id,
       coalesce(a.driver_serv_type, -10000) AS driver_serv_type,
       count(DISTINCT person) AS people, count(*) AS orders,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS gmv,
       coalesce(sum(distance), 0)::BIGINT AS distance
FROM aged a
GROUP BY side, grain, cohort_start, age, CUBE (a.city_id, a.driver_serv_type)
