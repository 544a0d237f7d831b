WITH days AS (
    SELECT DISTINCT (create_time + INTERVAL 1 HOUR)::DATE AS dt, merchant_id FROM (
        SELECT create_time, affiliate_id AS merchant_id FROM wallet_records
        WHERE affiliate_type = 'MERCHANT'
        UNION ALL SELECT create_time, merchant_id FROM merchant_bonuses)
    UNION SELECT dt, user_id FROM {{reporting_days}}, user_log WHERE user_role = 'merchant'
)
SELECT d.dt, d.merchant_id, u.user_role, coalesce(u.city_id, -999) AS city_id,
       coalesce(arg_min(member_id, distance) FILTER (member_level = 1), 0) AS level_1_id,
       coalesce(arg_min(member_id, distance) FILTER (member_level = 2), 0) AS level_2_id,
       coalesce(arg_min(member_id, distance) FILTER (member_level = 3), 0) AS level_3_id,
       coalesce(arg_min(member_id, distance) FILTER (member_level = 4), 0) AS level_4_id,
       coalesce(arg_min(member_id, distance) FILTER (member_level = 5), 0) AS level_5_id,
       coalesce(arg_min(member_id, distance) FILTER (member_level = 6), 0) AS level_6_id
FROM (SELECT *, greatest(dt, (SELECT min(dt) FROM staff_snapshots)) AS tree_dt FROM days) d
ASOF LEFT JOIN {{user_states}} u ON u.user_id = d.merchant_id AND d.dt >= u.since
LEFT JOIN {{staff_chains}} c ON c.staff_id = u.bd_id AND c.dt = d.tree_dt
GROUP BY d.dt, d.merchant_id, u.user_role, u.city_id
