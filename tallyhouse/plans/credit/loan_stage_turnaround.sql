WITH a AS (
    SELECT *, unnest(['day', 'week', 'month']) AS grain, loan_time IS NOT NULL AS done,
           list_min([r.create_time FOR r IN audits IF r.audit_type = 1]) AS first_start,
           list_max([r.update_time FOR r IN audits IF r.audit_type = 1]) AS first_end,
           list_min([r.create_time FOR r IN audits IF r.audit_type = 2]) AS final_start,
           list_max([r.update_time FOR r IN audits IF r.audit_type = 2]) AS final_end
    FROM loan_orders
)
SELECT grain, date_trunc(grain, create_time + INTERVAL 1 HOUR)::DATE AS period_start,
       count(*) AS applications, count(*) FILTER (done) AS completed,
       avg(epoch(first_start - create_time) / 60) FILTER (done) AS first_wait_mins,
       avg(epoch(first_end - first_start) / 60) FILTER (done) AS first_review_mins,
       avg(epoch(final_start - first_end) / 60) FILTER (done) AS final_wait_mins,
       avg(epoch(final_end - final_start) / 60) FILTER (done) AS final_review_mins,
       avg(epoch(pay_time - final_end) / 60) FILTER (done) AS payment_mins,
       avg(epoch(loan_time - create_time) / 3600) AS total_hours
FROM a
GROUP BY ALL
