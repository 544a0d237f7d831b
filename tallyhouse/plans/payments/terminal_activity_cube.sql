WITH sightings AS (
    SELECT 'active' AS kind, dt, provider, state_name, order_status, t.terminal_id,
           originator_id AS agent
    FROM {{current_transactions}} t LEFT JOIN {{current_users}} ON user_id = originator_id
    WHERE record_type = 'pos' AND originator_type = 'USER'
    UNION ALL
    SELECT 'bound', DATE '2025-01-15', pos_provider, state_name, NULL, terminal_id, user_id
    FROM {{current_users}} WHERE user_role = 'agent' AND terminal_id IS NOT NULL
), s AS (
    SELECT kind, dt, terminal_id, agent,
           if(trim(provider, ' ') <> '', provider, '-') AS p,
           if(trim(state_name, ' ') <> '', state_name, '-') AS st,
           if(trim(order_status, ' ') <> '', order_status, '-') AS os
    FROM sightings
)
SELECT kind, dt, coalesce(p, 'ALL') AS provider, coalesce(st, 'ALL') AS state_name,
       coalesce(os, 'ALL') AS order_status,
       count(DISTINCT terminal_id) AS terminals, count(DISTINCT agent) AS agents
FROM s WHERE kind = 'active'
GROUP BY kind, dt, GROUPING SETS ((p), (p, os), (p, st, os), (st, os), (st), (os), ())
UNION ALL
SELECT kind, dt, coalesce(p, 'ALL'), coalesce(st, 'ALL'), 'ALL',
       count(DISTINCT terminal_id), count(DISTINCT agent)
FROM s WHERE kind = 'bound'
GROUP BY kind, dt, CUBE (p, st)
