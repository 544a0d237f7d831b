SELECT d.driver_id, d.dt,
       count(o.id) AS orders,
       count(*) FILTER (status = 5) AS paid,
       count(*) FILTER (status = 6 AND cancel_role = 2) AS driver_cancels,
       coalesce(sum(distance) FILTER (status = 5), 0)::BIGINT AS paid_distance,
       count(*) FILTER (status = 5 AND local_hour BETWEEN 16 AND 19) AS peak_trips,
       count(score) AS ratings,
       coalesce(sum(score), 0)::BIGINT AS score_sum,
       count(*) FILTER (score <= 3) AS bad_ratings,
       online_secs,
       (SELECT app_version FROM {{app_events}} e
        WHERE event_name = 'active' AND app_name = 'driver' AND app_version IS NOT NULL
          AND e.user_id = d.driver_id::VARCHAR AND e.dt = d.dt
        ORDER BY received_at DESC, app_version DESC LIMIT 1) AS app_version
FROM {{driver_days}} d
LEFT JOIN {{current_orders}} o ON o.driver_id = d.driver_id AND o.dt = d.dt
GROUP BY d.driver_id, d.dt, online_secs
