WITH states AS MATERIALIZED (
    SELECT *, date_trunc('hour', update_time) + INTERVAL 1 HOUR AS since
    FROM user_log WHERE __deleted = 'false'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, since
        ORDER BY update_time DESC, __ts_ms DESC, __file DESC, __pos::HUGEINT DESC)
), activations AS (
    SELECT user_id, min(traded) AS activated
    FROM (SELECT user_id, date_trunc('hour', create_time) + INTERVAL 1 HOUR AS traded
          FROM {{transaction_legs}} WHERE record_type <> 'savings') t
    ASOF JOIN (SELECT user_id AS agent_id, since, user_role FROM states)
        ON agent_id = user_id AND traded >= since
    WHERE user_role = 'agent' GROUP BY user_id
), hours AS (
    FROM (SELECT dt + to_hours(unnest(range(24))) AS hour_start FROM {{reporting_days}}),
         (SELECT DISTINCT user_id FROM states WHERE user_role = 'agent' OR terminal_id IS NOT NULL)
), members AS (
    SELECT hour_start, terminal_id, activated, user_role = 'agent' AS is_agent,
           if(trim(pos_provider, ' ') <> '', pos_provider, '-') AS own_provider,
           if(is_agent AND trim(state_name, ' ') <> '', state_name, '-') AS own_state
    FROM hours h ASOF JOIN states s ON s.user_id = h.user_id AND hour_start >= since
    LEFT JOIN activations a ON a.user_id = h.user_id
    WHERE is_agent OR terminal_id IS NOT NULL
)
SELECT hour_start,
       coalesce(own_provider, 'ALL') AS provider, coalesce(own_state, 'ALL') AS state_name,
       count(DISTINCT terminal_id) AS terminals, count(terminal_id) AS owners,
       count(*) FILTER (is_agent) AS agents,
       count(*) FILTER (is_agent AND activated <= hour_start) AS activated_agents,
       count(*) FILTER (is_agent AND activated = hour_start) AS newly_activated
FROM members
GROUP BY hour_start, CUBE (own_provider, own_state)
