WITH credited AS (
    SELECT DISTINCT member_id, order_no, record_type, originator_id, amount, t.dt
    FROM {{current_transactions}} t
    JOIN {{current_users}} ON user_id = originator_id
    JOIN {{staff_chains}} c
        ON c.staff_id = bd_id AND c.dt = greatest(t.dt, (SELECT min(dt) FROM staff_snapshots))
    WHERE order_status = 'SUCCESS' AND record_type IN ('cash_in', 'cash_out', 'pos')
      AND t.dt <= DATE '2025-01-15'
)
SELECT member_id AS staff_id, record_type,
       count(*) FILTER (dt = DATE '2025-01-15') AS count_day,
       sum(if(dt = DATE '2025-01-15', amount, 0))::BIGINT AS amount_day,
       count(*) FILTER (dt >= DATE '2025-01-01') AS count_month,
       sum(if(dt >= DATE '2025-01-01', amount, 0))::BIGINT AS amount_month,
       count(DISTINCT originator_id) FILTER (dt >= DATE '2025-01-01') AS agents_month,
       count(*) AS count_all, sum(amount)::BIGINT AS amount_all
FROM credited
GROUP BY ALL
