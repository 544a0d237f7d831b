SELECT bucket_start, app_name, count(DISTINCT user_id) AS active_users
FROM (
    SELECT epoch_ms(received_at) // 300000 * 300 AS bucket_start, common.user_id,
           unnest([coalesce(common.app_name, '-'), 'ALL']) AS app_name
    FROM app_uploads WHERE common.user_id <> ''
)
GROUP BY ALL
