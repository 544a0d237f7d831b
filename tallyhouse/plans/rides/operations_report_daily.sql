WITH d AS (
    SELECT dt, coalesce(o.city_id, -10000) AS city_id, count(*) AS orders,
           count(*) FILTER (status IN (4, 5)) AS finished
    FROM {{current_orders}} o GROUP BY dt, ROLLUP (o.city_id)
)
SELECT d.*, d.finished / d.orders AS finish_rate,
       coalesce(d.finished / nullif(everywhere.finished, 0), 0) AS finished_share,
       (SELECT coalesce(sum(p.finished), 0) / 4 FROM d p
        WHERE p.city_id = d.city_id AND d.dt - p.dt IN (7, 14, 21, 28)) AS weekday_baseline,
       coalesce(d.finished / nullif(yesterday.finished, 0) - 1, 0) AS change_1d,
       coalesce(d.finished / nullif(last_week.finished, 0) - 1, 0) AS change_7d
FROM d
JOIN d everywhere ON everywhere.dt = d.dt AND everywhere.city_id = -10000
LEFT JOIN d yesterday ON yesterday.dt = d.dt - 1 AND yesterday.city_id = d.city_id
LEFT JOIN d last_week ON last_week.dt = d.dt - 7 AND last_week.city_id = d.city_id
