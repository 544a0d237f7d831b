WITH t AS (
    SELECT *,
           CASE WHEN record_type IN ('transfer', 'cash_in', 'cash_out') THEN 'Transfer of Account'
                WHEN record_type = 'bill' THEN 'Life Payment'
                WHEN record_type = 'cash_to_card' THEN 'Cash to Card'
                WHEN record_type IN ('pos', 'card_topup') THEN 'Account Recharge' END AS service,
           CASE WHEN record_type = 'pos' THEN terminal_id
                WHEN record_type IN ('card_topup', 'cash_to_card') THEN card_no_encrypted
                ELSE affiliate_id::VARCHAR END AS other_side
    FROM {{current_transactions}}
)
SELECT order_no, dt, service, record_type, order_status, originator_id,
       if(service = 'Account Recharge', 'IN', 'OUT') AS originator_flow,
       if(trim(other_side, ' ') <> '', other_side, '-') AS counterparty,
       if(trim(o.user_role, ' ') <> '', o.user_role, '-') AS originator_role,
       if(trim(o.state_name, ' ') <> '', o.state_name, '-') AS state_name,
       if(trim(a.user_role, ' ') <> '', a.user_role, '-') AS affiliate_role,
       amount, coalesce(fee_amount, 0) AS fee_amount
FROM t
LEFT JOIN {{current_users}} o ON o.user_id = originator_id
LEFT JOIN {{current_users}} a ON a.user_id = affiliate_id
WHERE service IS NOT NULL
