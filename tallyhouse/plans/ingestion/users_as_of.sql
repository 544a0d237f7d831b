SELECT user_id, user_role, kyc_level, state_name, city_id, bd_id, terminal_id, pos_provider
FROM user_log
WHERE __deleted = 'false' AND update_time <= TIMESTAMP '2025-01-15 22:00:00'
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id ORDER BY update_time DESC, __ts_ms DESC, __file DESC, __pos::HUGEINT DESC)
