WITH trips AS (
    SELECT *, date_trunc('week', dt)::DATE AS monday FROM {{current_orders}} WHERE status IN (4, 5)
), members AS (
    SELECT DISTINCT user_id, city_id, driver_serv_type, monday AS cohort_week FROM trips
), aged AS (
    SELECT *, ((monday - cohort_week) // 7)::INT AS age
    FROM members JOIN trips USING (user_id, city_id, driver_serv_type)
    WHERE monday - cohort_week BETWEEN 0 AND 84
)
SELECT cohort_week, age, coalesce(a.city_id, -10000) AS city_id,
       coalesce(a.driver_serv_type, -10000) AS driver_serv_type,
       count(DISTINCT user_id) AS users, count(*) AS orders,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS gmv
FROM aged a
GROUP BY cohort_week, age, CUBE (a.city_id, a.driver_serv_type)
