SELECT *, (create_time + INTERVAL 1 HOUR)::DATE AS dt
FROM wallet_records
QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY update_time DESC) = 1
