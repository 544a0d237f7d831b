SELECT driver_id, dt, online_secs, on_order_secs, online_secs - on_order_secs AS free_secs,
       len(online_slots) - len(good) AS bad_slots
FROM {{driver_days}}
WHERE len(online_slots) > 0
