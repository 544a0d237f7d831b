WITH readings AS (
    SELECT city_id, dt, j ->> 'weather' AS weather, epoch_ms(logged_at) // 600000 AS bucket
    FROM {{valid_messages}} JOIN cities ON lower(city_name) = lower(j ->> 'city')
    WHERE event_name = 'weather_reading' AND (j ->> 'weather') IS NOT NULL
), prevailing AS (
    SELECT city_id, dt, weather FROM readings GROUP BY city_id, dt, weather
    QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY count(*) DESC, weather) = 1
), placed AS (
    SELECT city_id, dt, count(*) AS orders,
           count(*) FILTER (EXISTS (
               SELECT 1 FROM readings r
               WHERE r.city_id = o.city_id AND bucket = o.create_time // 600
                 AND weather IN ('Rain', 'Light rain', 'Thunderstorm', 'Thundershower', 'A shower')
           )) AS wet_orders
    FROM {{current_orders}} o
    WHERE city_id IN (SELECT city_id FROM cities)
    GROUP BY city_id, dt
)
SELECT city_id, dt, weather, coalesce(orders, 0) AS orders, coalesce(wet_orders, 0) AS wet_orders
FROM prevailing FULL JOIN placed USING (city_id, dt)
