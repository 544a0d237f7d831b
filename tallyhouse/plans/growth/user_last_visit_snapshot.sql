SELECT user_id, max(sec) AS last_visit,
       last(e.device_id ORDER BY sec, e.device_id) FILTER (e.device_id <> '') AS device_id,
       last(e.app_version ORDER BY sec, e.app_version) FILTER (e.app_version <> '') AS app_version
FROM {{app_events}} e
WHERE event_name = 'login' AND user_id <> '' AND sec IS NOT NULL
GROUP BY user_id
