WITH d AS (SELECT driver_id, dt, balance FROM {{driver_days}} WHERE balance IS NOT NULL)
SELECT d.driver_id, d.dt, d.balance,
       avg(p.balance) FILTER (d.dt - p.dt < 7) AS mean_7d,
       avg(p.balance) FILTER (d.dt - p.dt < 30) AS mean_30d,
       avg(p.balance) FILTER (p.dt >= date_trunc('week', d.dt)) AS mean_week,
       avg(p.balance) FILTER (p.dt >= date_trunc('month', d.dt)) AS mean_month
FROM d JOIN d p ON p.driver_id = d.driver_id AND p.dt <= d.dt
GROUP BY ALL
