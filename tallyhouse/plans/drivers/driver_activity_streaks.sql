WITH active AS (
    SELECT DISTINCT driver_id, dt FROM {{current_orders}}
    WHERE status IN (4, 5) AND driver_id <> 0 AND DATE '2025-01-15' - dt BETWEEN 0 AND 29
), run_starts AS (
    SELECT * FROM active EXCEPT SELECT driver_id, dt + 1 FROM active
), run_ends AS (
    SELECT * FROM active EXCEPT SELECT driver_id, dt - 1 FROM active
), runs AS (
    SELECT s.driver_id, s.dt, min(e.dt) - s.dt + 1 AS run_days
    FROM run_starts s JOIN run_ends e ON e.driver_id = s.driver_id AND e.dt >= s.dt
    GROUP BY s.driver_id, s.dt
)
SELECT driver_id, sum(run_days)::INT AS active_days, count(*)::INT AS streaks,
       max(run_days)::INT AS longest_streak, first(dt ORDER BY run_days DESC, dt) AS longest_start
FROM runs
GROUP BY driver_id
