SELECT grain, date_trunc(grain, create_time + INTERVAL 1 HOUR)::TIMESTAMP AS period_start,
       record_type, scenario, order_status,
       count(*) AS transactions, sum(t.amount)::BIGINT AS amount,
       coalesce(sum(fee_amount), 0)::BIGINT AS fees,
       min(t.amount) AS min_amount, max(t.amount) AS max_amount, avg(t.amount) AS mean_amount,
       count(DISTINCT originator_id) AS originators
FROM (
    SELECT * REPLACE (coalesce(nullif(scenario, ''), '-') AS scenario),
           unnest(['hour', 'day', 'week', 'month']) AS grain
    FROM {{current_transactions}}
) t
GROUP BY ALL
