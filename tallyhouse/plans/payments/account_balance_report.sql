WITH owned AS (
    SELECT dt, user_role AS role, account_type AS kind,
           if(role IN ('customer', 'agent', 'merchant') AND kind IN ('bonus', 'cash', 'frozen'),
              coalesce(balance, 0) * 0.01, 0) AS held
    FROM (SELECT DISTINCT * FROM account_balances) a
    ASOF JOIN {{user_states}} u ON a.user_id = u.user_id AND dt >= since
)
SELECT dt,
       sum(held)::DECIMAL(20, 2) AS total,
       sum(if(kind = 'bonus', held, 0))::DECIMAL(20, 2) AS bonus_total,
       sum(if(kind = 'cash', held, 0))::DECIMAL(20, 2) AS cash_total,
       sum(if(kind = 'frozen', held, 0))::DECIMAL(20, 2) AS frozen_total,
       sum(if(role = 'customer', held, 0))::DECIMAL(20, 2) AS customer_total,
       sum(if(role = 'customer' AND kind = 'bonus', held, 0))::DECIMAL(20, 2) AS customer_bonus,
       sum(if(role = 'customer' AND kind = 'cash', held, 0))::DECIMAL(20, 2) AS customer_cash,
       sum(if(role = 'customer' AND kind = 'frozen', held, 0))::DECIMAL(20, 2) AS customer_frozen,
       sum(if(role = 'agent', held, 0))::DECIMAL(20, 2) AS agent_total,
       sum(if(role = 'agent' AND kind = 'bonus', held, 0))::DECIMAL(20, 2) AS agent_bonus,
       sum(if(role = 'agent' AND kind = 'cash', held, 0))::DECIMAL(20, 2) AS agent_cash,
       sum(if(role = 'agent' AND kind = 'frozen', held, 0))::DECIMAL(20, 2) AS agent_frozen,
       sum(if(role = 'merchant', held, 0))::DECIMAL(20, 2) AS merchant_total,
       sum(if(role = 'merchant' AND kind = 'bonus', held, 0))::DECIMAL(20, 2) AS merchant_bonus,
       sum(if(role = 'merchant' AND kind = 'cash', held, 0))::DECIMAL(20, 2) AS merchant_cash,
       sum(if(role = 'merchant' AND kind = 'frozen', held, 0))::DECIMAL(20, 2) AS merchant_frozen
FROM owned
GROUP BY dt
ORDER BY dt DESC
LIMIT 14
