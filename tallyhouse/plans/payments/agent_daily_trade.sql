SELECT dt, l.user_id, record_type, bd_id, count(*) AS transactions, sum(amount)::BIGINT AS amount
FROM {{transaction_legs}} l
ASOF JOIN {{user_states}} u ON l.user_id = u.user_id AND dt >= since
WHERE record_type <> 'savings' AND user_role = 'agent'
GROUP BY ALL
