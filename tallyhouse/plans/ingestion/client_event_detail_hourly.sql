WITH relayed AS (
    SELECT logged_at, if(json_valid(j ->> 'msg'), j ->> 'msg', NULL)::JSON AS msg
    FROM {{valid_messages}}
    WHERE event_name = 'relayed_upload' AND (j ->> 'type') IN ('driver', 'passenger')
)
SELECT 'direct' AS feed, received_at::DATE AS dt, strftime(received_at, '%H') AS hr, ip, user_id,
       platform, app_name, app_version, device_id, event_time, event_name, tid, event_value
FROM {{app_events}}
UNION ALL
SELECT 'relayed', logged_at::DATE, strftime(logged_at, '%H'), NULL, c ->> 'user_id',
       c ->> 'platform', c ->> 'app_name', c ->> 'app_version', c ->> 'device_id',
       e ->> 'event_time', e ->> 'event_name', e ->> 'tid', e ->> 'event_value'
FROM (SELECT logged_at, msg -> 'common' AS c, unnest((msg -> 'event_list')::JSON[]) AS e
      FROM relayed)
