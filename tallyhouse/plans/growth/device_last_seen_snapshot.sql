SELECT common.device_id, min(received_at) AS first_seen, max(received_at) AS last_seen,
       last(common.user_id ORDER BY received_at, common.user_id) FILTER (common.user_id <> '')
           AS last_user_id
FROM app_uploads
WHERE common.device_id <> ''
GROUP BY ALL
