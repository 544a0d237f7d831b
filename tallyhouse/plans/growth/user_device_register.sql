SELECT *, count(*) OVER (PARTITION BY device_id) AS device_users,
       count(*) OVER (PARTITION BY user_id) AS user_devices
FROM (
    SELECT common.user_id, common.device_id, max(received_at) AS last_seen
    FROM app_uploads
    WHERE len(event_list) > 0 AND common.user_id <> '' AND common.device_id <> ''
    GROUP BY ALL
)
