SELECT *,
       unnest(CASE
           WHEN lower(j ->> 'is_multiple') = 'true'
                AND event_name IN ('dispatch_assign_driver', 'dispatch_push_driver')
           THEN (j -> 'order_list')::BIGINT[]
           ELSE [(j ->> 'order_id')::BIGINT]
       END) AS order_id
FROM {{valid_messages}}
WHERE event_name LIKE 'dispatch%'
