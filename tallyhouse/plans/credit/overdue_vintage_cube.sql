WITH i AS (
    SELECT order_id, current_period, repayment_status,
           (repayment_time + INTERVAL 1 HOUR)::DATE AS due_dt, DATE '2025-01-16' - due_dt AS aged,
           if(repayment_status = 3 AND real_repayment_time IS NOT NULL,
              (real_repayment_time + INTERVAL 1 HOUR)::DATE - due_dt, aged) AS late
    FROM loan_instalments WHERE due_dt <= DATE '2025-01-15'
), l AS (
    SELECT order_id, grain, date_trunc(grain, loan_time + INTERVAL 1 HOUR)::DATE AS period_start,
           unnest([0, 3, 5, 7, 15, 30]) AS threshold
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM loan_orders)
    WHERE order_status = 81 AND loan_time IS NOT NULL
)
SELECT grain, period_start, threshold,
       count(DISTINCT order_id) AS loans,
       count(DISTINCT order_id) FILTER (aged > threshold) AS due_loans,
       count(DISTINCT order_id) FILTER (aged > threshold AND repayment_status <> 3)
           AS overdue_loans,
       count(DISTINCT order_id) FILTER (aged > threshold AND current_period = 1) AS first_due_loans,
       count(DISTINCT order_id) FILTER (late > threshold AND current_period = 1)
           AS first_overdue_loans,
       coalesce(overdue_loans / nullif(due_loans, 0), 0) AS overdue_rate,
       coalesce(first_overdue_loans / nullif(first_due_loans, 0), 0) AS first_overdue_rate
FROM l JOIN i USING (order_id)
GROUP BY grain, period_start, threshold
