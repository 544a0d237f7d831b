SELECT originator_id AS user_id, * FROM {{current_transactions}}
WHERE originator_type = 'USER' AND originator_id IS NOT NULL
UNION ALL
SELECT affiliate_id, * FROM {{current_transactions}}
WHERE affiliate_type = 'USER' AND affiliate_id IS NOT NULL
  AND record_type IN ('transfer', 'cash_in', 'cash_out')
