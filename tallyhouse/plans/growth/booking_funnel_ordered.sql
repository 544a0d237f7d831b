WITH steps AS (
    SELECT user_id, platform, app_version, tid, epoch_ms((sec + 3600) * 1000)::DATE AS event_dt,
           CASE event_name
               WHEN 'home_show' THEN 1
               WHEN 'choose_end_point_click' THEN 2
               WHEN 'recommended_destination_click' THEN 2
               WHEN 'request_a_ride_show' THEN 3
               WHEN 'success_request_a_ride' THEN 4
               WHEN 'successful_order_show' THEN 5
               WHEN 'complete_the_order_show' THEN 6
               WHEN 'complete_the_payment_show' THEN 7
           END AS step,
           max(sec) AS at_sec
    FROM {{app_events}}
    WHERE tid IS NOT NULL AND sec IS NOT NULL AND step IS NOT NULL
    GROUP BY ALL
), ordered AS (
    SELECT *, step - lag(step, 1, 0) OVER w AS rise, at_sec - lag(at_sec) OVER w AS gap
    FROM steps
    WINDOW w AS (PARTITION BY user_id, platform, app_version, tid, event_dt ORDER BY at_sec, step)
), counted AS (
    SELECT *, coalesce(app_version, '-') AS release FROM ordered
    WINDOW trace AS (PARTITION BY user_id, platform, app_version, tid, event_dt)
    QUALIFY step = 1 OR count(*) FILTER (rise = 1) OVER trace = max(step) OVER trace
)
SELECT event_dt AS dt, coalesce(release, 'ALL') AS app_version, step, count(*) AS traces,
       count(DISTINCT user_id) AS users,
       avg(gap) FILTER (step > 1 AND gap > 0 AND gap < 900) AS mean_secs
FROM counted
GROUP BY event_dt, step, ROLLUP (release)
