WITH o AS (
    SELECT *, count(*) FILTER (status IN (4, 5) AND driver_id <> 0)
                  OVER (PARTITION BY dt, city_id, driver_id) AS driver_trips
    FROM {{current_orders}}
)
SELECT dt, city_id, coalesce(c.country_code, 'nal') AS country_code,
       count(*) AS orders,
       count(*) FILTER (status IN (4, 5)) AS finished,
       coalesce(sum(price) FILTER (status IN (4, 5)), 0)::DECIMAL(20, 2) AS gmv,
       count(DISTINCT nullif(driver_id, 0)) FILTER (status IN (4, 5)) AS finishing_drivers,
       max(driver_trips) AS top_driver_trips
FROM o LEFT JOIN cities c USING (city_id)
GROUP BY ALL
