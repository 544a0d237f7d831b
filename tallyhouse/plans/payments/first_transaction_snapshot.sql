WITH legs AS (
    SELECT originator_id AS user_id, 'originator' AS side, * FROM wallet_records
    WHERE originator_type = 'USER'
    UNION ALL
    SELECT affiliate_id, 'affiliate', * FROM wallet_records
    WHERE affiliate_type = 'USER' AND record_type IN ('transfer', 'cash_in', 'cash_out')
)
SELECT user_id, (update_time + INTERVAL 1 HOUR)::DATE AS load_dt, side, order_no, create_time,
       record_type, amount
FROM legs
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY load_dt, create_time, order_no, update_time, side DESC) = 1
