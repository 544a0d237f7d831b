WITH u AS (
    SELECT *, to_hours(coalesce(utc_offset, 0)) AS ahead
    FROM user_log LEFT JOIN cities USING (city_id)
    WHERE __deleted = 'false'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id
        ORDER BY update_time DESC, __ts_ms DESC, __file DESC, __pos::HUGEINT DESC)
)
SELECT user_id, mobile, full_name, user_role, kyc_level, state_name,
       coalesce(country_code, 'nal') AS country_code, update_time + ahead AS local_update_time,
       (TIMESTAMP '2025-01-15 22:00:00' + ahead)::DATE AS dt,
       strftime(TIMESTAMP '2025-01-15 22:00:00' + ahead, '%H') AS hr
FROM u
