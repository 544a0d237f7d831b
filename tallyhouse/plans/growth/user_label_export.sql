WITH recent AS (
    SELECT * FROM {{current_orders}} WHERE dt BETWEEN DATE '2025-01-08' AND DATE '2025-01-15'
), counted AS (
    SELECT user_id, mobile, register_dt,
           (SELECT count(*) FROM recent o WHERE o.user_id = u.user_id AND status = 5) AS paid,
           (SELECT count(*) FROM recent o WHERE o.user_id = u.user_id AND status = 6) AS cancelled,
           (SELECT count(DISTINCT dt) FROM {{app_events}} e
            WHERE e.user_id = u.user_id::VARCHAR AND event_name = 'login'
              AND dt BETWEEN DATE '2025-01-08' AND DATE '2025-01-15') AS login_days
    FROM {{current_users}} u
)
SELECT user_id, 'user_tag_' || mobile AS cache_key,
       '[' || concat_ws(',', if(register_dt >= DATE '2025-01-09', '1', NULL),
                             if(login_days > 1 AND paid = 0, '2', NULL),
                             if(login_days > 1 AND paid > 1, '3', NULL),
                             if(cancelled > paid, '4', NULL)) || ']' AS labels,
       86400 AS ttl_secs
FROM counted
WHERE mobile IS NOT NULL AND labels <> '[]'
