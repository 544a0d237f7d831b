WITH legs AS (
    SELECT originator_id AS user_id, 'originator' AS side, * FROM wallet_records
    WHERE originator_type = 'USER'
    UNION ALL
    SELECT affiliate_id, 'affiliate', * FROM wallet_records
    WHERE affiliate_type = 'USER' AND record_type IN ('transfer', 'cash_in', 'cash_out')
)
SELECT user_id, scenario, side, order_no, create_time, update_time, record_type, amount,
       order_status
FROM (SELECT * REPLACE (coalesce(nullif(scenario, ''), '-') AS scenario) FROM legs)
WHERE user_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, scenario
    ORDER BY create_time DESC, order_no DESC, update_time DESC, side DESC)
