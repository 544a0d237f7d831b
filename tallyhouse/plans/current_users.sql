SELECT *, (register_time + INTERVAL 1 HOUR)::DATE AS register_dt
FROM user_log
WHERE __deleted = 'false'
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC) = 1
