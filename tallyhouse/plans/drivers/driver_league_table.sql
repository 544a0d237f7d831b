WITH totals AS (
    SELECT grain, date_trunc(grain, dt)::DATE AS period_start, league AS city_id, driver_id,
           count(*) AS trips, coalesce(sum(price), 0)::DECIMAL(20, 2) AS gmv
    FROM (SELECT *, unnest([city_id, -10000]) AS league FROM {{current_orders}}),
         (VALUES ('week'), ('month')) grains(grain)
    WHERE status IN (4, 5) AND driver_id <> 0
    GROUP BY 1, 2, 3, 4
)
SELECT *, rank() OVER by_trips AS place, dense_rank() OVER by_trips AS tier,
       count(*) OVER (PARTITION BY grain, period_start, city_id) AS drivers,
       percent_rank() OVER by_trips AS share_ahead
FROM totals
WINDOW by_trips AS (PARTITION BY grain, period_start, city_id ORDER BY trips DESC)
