WITH hours AS (
    SELECT DISTINCT order_no,
           (create_time + INTERVAL 1 HOUR)::DATE + to_hours(unnest(range(24))) AS hour_start
    FROM wallet_records
), known AS (
    -- A local hour ends at the UTC time that reads the same as its start.
    SELECT * FROM hours JOIN wallet_records USING (order_no)
    WHERE update_time < hour_start
    QUALIFY row_number() OVER (PARTITION BY order_no, hour_start ORDER BY update_time DESC) = 1
), credited AS (
    SELECT DISTINCT hour_start, member_id, member_level, order_no, record_type, amount
    FROM known
    JOIN {{current_users}} ON user_id = originator_id
    JOIN {{staff_chains}} c ON c.staff_id = bd_id
        AND c.dt = greatest(hour_start::DATE, (SELECT min(dt) FROM staff_snapshots))
    WHERE order_status = 'SUCCESS' AND record_type IN ('cash_in', 'cash_out', 'pos')
      AND (create_time + INTERVAL 1 HOUR)::DATE = hour_start::DATE
)
SELECT hour_start, member_id AS staff_id, member_level AS job_level,
       count(*) FILTER (record_type = 'cash_in') AS cash_in_count,
       sum(if(record_type = 'cash_in', amount, 0))::BIGINT AS cash_in_amount,
       count(*) FILTER (record_type = 'cash_out') AS cash_out_count,
       sum(if(record_type = 'cash_out', amount, 0))::BIGINT AS cash_out_amount,
       count(*) FILTER (record_type = 'pos') AS pos_count,
       sum(if(record_type = 'pos', amount, 0))::BIGINT AS pos_amount
FROM credited
GROUP BY ALL
