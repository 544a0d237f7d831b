SELECT *,
       CASE WHEN json_valid(event_values) THEN event_values::JSON END AS j,
       (logged_at + INTERVAL 1 HOUR)::DATE AS dt
FROM server_log
WHERE json_valid(event_values)
