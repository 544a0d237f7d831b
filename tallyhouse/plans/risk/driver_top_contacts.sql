WITH records AS (
    SELECT user_id, if(json_valid(j ->> 'call_record'), j ->> 'call_record', NULL)::JSON AS c
    FROM {{app_events}} WHERE event_name = 'call_record' AND user_id <> ''
), answered AS (
    SELECT user_id, c ->> 'name' AS contact_name, c ->> 'phone' AS phone,
           (c ->> 'call_time')::BIGINT AS call_time
    FROM records WHERE (c ->> 'call_duration')::BIGINT > 0
)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id
           ORDER BY count(*) DESC, max(call_time) DESC, phone, contact_name)::INT AS contact_rank,
       contact_name, phone, count(*) AS calls, max(call_time) AS last_call_time
FROM answered
WHERE contact_name IS NOT NULL AND phone IS NOT NULL
  AND epoch_ms((call_time + 3600) * 1000)::DATE BETWEEN DATE '2025-01-01' AND DATE '2025-01-15'
GROUP BY user_id, contact_name, phone
QUALIFY contact_rank <= 10
