WITH i AS (
    SELECT *, (repayment_time + INTERVAL 1 HOUR)::DATE AS due_dt,
           (real_repayment_time + INTERVAL 1 HOUR)::DATE AS paid_dt
    FROM loan_instalments
)
SELECT id, order_id, current_period, due_dt, (DATE '2025-01-16' - due_dt)::INT AS days_due,
       CASE WHEN repayment_status <> 3 OR paid_dt IS NULL THEN 'OVERDUE'
            WHEN paid_dt <= due_dt THEN 'CLEARED' ELSE 'OVERDUE_CLEARED' END AS ageing,
       CASE ageing WHEN 'OVERDUE' THEN days_due WHEN 'CLEARED' THEN 0
                   ELSE paid_dt - due_dt END::INT AS days_late,
       if(ageing = 'OVERDUE', greatest(month_total_amount - coalesce(real_total_amount, 0), 0), 0)
           AS outstanding
FROM i
WHERE due_dt <= DATE '2025-01-15'
