SELECT *, (update_time + INTERVAL 1 HOUR)::DATE AS since
FROM user_log
WHERE __deleted = 'false'
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, since
    ORDER BY update_time DESC, __ts_ms DESC, __file DESC, __pos::HUGEINT DESC)
