SELECT date_trunc('hour', create_time) + INTERVAL 1 HOUR AS hour_start, record_type, order_status,
       count(*) AS transactions, sum(t.amount)::BIGINT AS amount
FROM (
    SELECT * FROM wallet_records
    WHERE update_time < date_trunc('hour', create_time) + INTERVAL 2 HOUR
    QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY update_time DESC) = 1
) t
GROUP BY ALL
