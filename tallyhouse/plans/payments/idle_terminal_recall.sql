WITH card_payments AS MATERIALIZED (
    FROM {{current_transactions}}
    WHERE record_type = 'pos' AND originator_type = 'USER'
      AND dt BETWEEN DATE '2025-01-09' AND DATE '2025-01-15'
)
SELECT user_id, terminal_id, pos_provider, bd_id
FROM {{current_users}} u
WHERE user_role = 'agent' AND terminal_id IS NOT NULL
  AND terminal_id NOT IN (SELECT p.terminal_id FROM card_payments p WHERE originator_id = u.user_id)
