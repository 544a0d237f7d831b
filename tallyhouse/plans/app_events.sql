SELECT received_at, ip, common.user_id, common.platform, common.app_name, common.app_version,
       common.device_id, e.event_time, e.event_name, e.tid, e.event_value,
       (received_at + INTERVAL 1 HOUR)::DATE AS dt,
       nullif(regexp_extract(e.event_time, '^[0-9]{10}'), '')::BIGINT AS sec,
       CASE WHEN json_valid(e.event_value) THEN e.event_value::JSON END AS j
FROM (SELECT received_at, ip, common, unnest(event_list) AS e FROM app_uploads)
