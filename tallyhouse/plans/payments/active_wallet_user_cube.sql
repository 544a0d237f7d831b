WITH parties AS (
    SELECT scenario, DATE '2025-01-15' - dt AS days_ago,
           unnest([originator_id, affiliate_id]) AS user_id,
           unnest([originator_type, affiliate_type]) AS party_type
    FROM {{current_transactions}}
), a AS (
    SELECT user_id, days_ago,
           if(trim(scenario, ' ') <> '', scenario, '-') AS scenario,
           if(trim(user_role, ' ') <> '', user_role, '-') AS user_role,
           if(trim(state_name, ' ') <> '', state_name, '-') AS state_name
    FROM parties JOIN {{current_users}} USING (user_id)
    WHERE party_type = 'USER' AND days_ago BETWEEN 0 AND 29
)
SELECT coalesce(a.scenario, 'ALL') AS scenario, coalesce(a.user_role, 'ALL') AS user_role,
       coalesce(a.state_name, 'ALL') AS state_name,
       count(DISTINCT user_id) FILTER (days_ago < 1) AS active_1d,
       count(DISTINCT user_id) FILTER (days_ago < 7) AS active_7d,
       count(DISTINCT user_id) AS active_30d
FROM a
GROUP BY CUBE (a.scenario, a.user_role, a.state_name)
HAVING count(*) > 0
