WITH held AS (
    SELECT user_id, if(account_type <> '', account_type, '-') AS account_type, dt,
           coalesce(sum(balance), 0)::BIGINT AS balance
    FROM (SELECT DISTINCT * FROM account_balances) GROUP BY 1, 2, 3
)
SELECT user_id, account_type, today.dt, today.balance,
       avg(past.balance) FILTER (today.dt - past.dt < 7) AS mean_7d,
       avg(past.balance) FILTER (today.dt - past.dt < 30) AS mean_30d,
       avg(past.balance) FILTER (past.dt >= date_trunc('week', today.dt)) AS mean_week,
       avg(past.balance) FILTER (past.dt >= date_trunc('month', today.dt)) AS mean_month
FROM held today JOIN held past USING (user_id, account_type)
WHERE past.dt <= today.dt
GROUP BY ALL
