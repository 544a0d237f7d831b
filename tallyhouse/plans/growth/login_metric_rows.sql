WITH u AS (SELECT user_id, register_dt, unnest([user_role, 'ALL']) AS user_role
           FROM {{current_users}}),
logins AS (
    SELECT DISTINCT u.user_id, user_role, dt
    FROM {{app_events}} e JOIN u ON e.user_id = u.user_id::VARCHAR
    WHERE event_name = 'login'
), cells AS (
    SELECT dt, unnest((SELECT list(DISTINCT user_role) FROM u)) AS user_role FROM {{reporting_days}}
)
SELECT dt, user_role, 'login_users_' || n || 'd' AS metric,
       (SELECT count(DISTINCT user_id) FROM logins l
        WHERE l.user_role = c.user_role AND c.dt - l.dt BETWEEN 0 AND n - 1) AS metric_value
FROM (SELECT *, unnest([1, 7, 30]) AS n FROM cells) c
UNION ALL
SELECT dt, user_role, 'registered_users',
       (SELECT count(*) FROM u WHERE u.user_role = c.user_role AND register_dt <= c.dt)
FROM cells c
