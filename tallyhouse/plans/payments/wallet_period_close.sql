WITH grains AS (SELECT unnest(['week', 'month']) AS grain),
logins AS (
    SELECT grain, date_trunc(grain, dt)::DATE AS period_start, u.user_id, user_role
    FROM {{app_events}} e JOIN {{current_users}} u ON e.user_id = u.user_id::VARCHAR, grains
    WHERE event_name = 'login'
), held AS (
    SELECT user_id, dt, metric, sum(coalesce(balance, 0)) AS balance
    FROM (SELECT DISTINCT *, unnest(['mean_' || account_type, 'mean_balance']) AS metric
          FROM account_balances WHERE account_type IN ('cash', 'savings'))
    GROUP BY ALL
), means AS (
    SELECT date_trunc('month', dt)::DATE AS period_start, metric, user_id, user_role,
           avg(balance) AS mean
    FROM held JOIN {{current_users}} USING (user_id) WHERE user_role <> 'merchant' GROUP BY ALL
), uses AS (
    SELECT grain, date_trunc(grain, dt)::DATE AS period_start,
           if(trim(provider, ' ') <> '', provider, '-') AS p,
           if(trim(state_name, ' ') <> '', state_name, '-') AS s,
           if(trim(order_status, ' ') <> '', order_status, '-') AS o,
           unnest(['terminals', 'agents']) AS metric,
           unnest([t.terminal_id, originator_id::VARCHAR]) AS entity
    FROM {{current_transactions}} t LEFT JOIN {{current_users}} ON user_id = originator_id, grains
    WHERE record_type = 'pos' AND originator_type = 'USER'
)
SELECT grain, period_start, 'login_users' AS metric, coalesce(l.user_role, 'ALL') AS user_role,
       'ALL' AS provider, 'ALL' AS state_name, 'ALL' AS order_status,
       count(DISTINCT user_id)::DOUBLE AS metric_value
FROM logins l GROUP BY grain, period_start, ROLLUP (l.user_role)
UNION ALL
SELECT 'month', period_start, metric, coalesce(user_role, 'ALL'), 'ALL', 'ALL', 'ALL', sum(mean)
FROM means WHERE mean > 0 GROUP BY period_start, metric, ROLLUP (user_role)
UNION ALL
SELECT grain, period_start, metric, 'ALL', coalesce(p, 'ALL'), coalesce(s, 'ALL'),
       coalesce(o, 'ALL'), count(DISTINCT entity)
FROM uses
GROUP BY grain, period_start, metric, CUBE (p, s, o)
HAVING p IS NULL OR s IS NULL OR o IS NOT NULL
