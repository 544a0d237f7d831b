WITH b AS (
    SELECT dt, originator_id, amount, fee_amount, order_status,
           coalesce(nullif(scenario, ''), '-') AS scenario,
           coalesce(nullif(provider, ''), '-') AS provider, coalesce(user_role, '-') AS user_role
    FROM {{current_transactions}} LEFT JOIN {{current_users}} ON user_id = originator_id
    WHERE record_type = 'bill'
)
SELECT dt, coalesce(b.scenario, 'ALL') AS scenario, coalesce(b.provider, 'ALL') AS provider,
       coalesce(b.user_role, 'ALL') AS user_role, coalesce(b.order_status, 'ALL') AS order_status,
       count(DISTINCT originator_id) AS payers, count(*) AS bills, sum(b.amount)::BIGINT AS amount,
       coalesce(sum(fee_amount), 0)::BIGINT AS fees
FROM b
GROUP BY dt, CUBE (b.scenario, b.provider, b.user_role, b.order_status)
