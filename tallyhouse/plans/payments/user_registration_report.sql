WITH days AS (
    SELECT (create_time + INTERVAL 1 HOUR)::DATE AS day FROM wallet_records
    UNION SELECT register_dt FROM {{current_users}}
), u AS (
    SELECT (SELECT max(day) FROM days) AS dt, user_role, register_dt,
           coalesce(kyc_level, -1) AS kyc_level,
           if(trim(state_name, ' ') <> '', state_name, '-') AS state_name,
           (SELECT min(l.dt) FROM {{transaction_legs}} l
            WHERE l.user_id = c.user_id AND order_status = 'SUCCESS') AS first_dt
    FROM {{current_users}} c
)
SELECT dt, coalesce(u.user_role, 'ALL') AS user_role, coalesce(u.kyc_level, -10000) AS kyc_level,
       coalesce(u.state_name, 'ALL') AS state_name,
       count(*) AS registered, count(*) FILTER (register_dt = dt) AS new_users,
       count(*) FILTER (first_dt <= dt) AS paying_users,
       count(*) FILTER (first_dt = dt) AS first_time_payers,
       paying_users / registered AS activation_rate
FROM u
GROUP BY dt, CUBE (u.user_role, u.kyc_level, u.state_name)
