WITH states AS (
    SELECT user_id, update_time AS valid_from,
           struct_pack(user_role, kyc_level, state_name, city_id, bd_id, terminal_id,
                       pos_provider) AS state
    FROM user_log WHERE __deleted = 'false'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, update_time ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC)
), changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT user_id, valid_from, lead(valid_from) OVER in_time AS valid_to,
       (row_number() OVER in_time)::INT AS version, state.*
FROM changes
WINDOW in_time AS (PARTITION BY user_id ORDER BY valid_from)
