WITH m AS (
    SELECT split_part(event_name, '_', 2) AS stage, (j ->> 'order_id')::BIGINT AS id,
           (j ->> 'round')::BIGINT AS attempt, j ->> 'reason' AS reason,
           coalesce(json_array_length(j, 'driver_ids'), 0) > 0 AS lists_some
    FROM (SELECT DISTINCT * FROM {{valid_messages}})
), attempts AS (
    SELECT dt, city_id, id, attempt,
           driver_id <> 0 AND attempt = max(attempt) OVER (PARTITION BY id) AS accepted,
           bool_or(stage = 'chose' AND lists_some) AS chosen,
           bool_or(stage = 'assign' AND lists_some) AS pushed,
           count(*) FILTER (stage = 'filter') AS filtered,
           count(*) FILTER (stage = 'filter' AND reason = 'not_idle') AS not_idle,
           count(*) FILTER (stage = 'filter' AND reason = 'assigned_another_job') AS other_job,
           count(*) FILTER (stage = 'filter' AND reason = 'not_in_service_mode') AS off_duty,
           count(*) FILTER (stage = 'filter' AND reason = 'assigned_this_order_before') AS asked
    FROM m JOIN {{current_orders}} USING (id)
    WHERE attempt IS NOT NULL
    GROUP BY dt, city_id, id, driver_id, attempt
    HAVING bool_or(stage = 'chose')
)
SELECT dt, city_id, count(*) AS rounds,
       avg((NOT chosen)::INT) AS no_driver_share,
       avg(pushed::INT) AS pushed_share,
       avg((chosen AND NOT pushed)::INT) AS all_filtered_share,
       avg(accepted::INT) AS accepted_share,
       sum(filtered)::BIGINT AS filters,
       sum(not_idle) / greatest(filters, 1) AS not_idle_share,
       sum(other_job) / greatest(filters, 1) AS other_job_share,
       sum(off_duty) / greatest(filters, 1) AS off_duty_share,
       sum(asked) / greatest(filters, 1) AS asked_before_share
FROM attempts
GROUP BY dt, city_id
