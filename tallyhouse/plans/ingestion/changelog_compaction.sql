SELECT delete_mode, user_id, mobile, user_role, kyc_level, state_name,
       __ts_ms, __file, __pos, __deleted
FROM (SELECT *, unnest(['apply', 'skip', 'keep']) AS delete_mode FROM user_log)
WHERE NOT (delete_mode = 'skip' AND __deleted = 'true')
QUALIFY NOT (delete_mode = 'apply' AND __deleted = 'true') AND 1 = row_number() OVER (
    PARTITION BY delete_mode, user_id ORDER BY __ts_ms DESC, __file DESC, __pos::HUGEINT DESC)
