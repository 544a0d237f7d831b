SELECT grain, date_trunc(grain, create_time + INTERVAL 1 HOUR)::DATE AS period_start,
       coalesce(a.terms, -10000) AS terms,
       count(*) AS applications,
       count(DISTINCT user_id) AS applicants,
       count(DISTINCT user_id) FILTER (order_status NOT IN (10, 12, 13, 99)) AS first_passed,
       count(DISTINCT user_id) FILTER (order_status NOT IN (10, 11, 12, 13, 30, 32, 99))
           AS final_passed,
       count(DISTINCT user_id) FILTER (order_status = 81) AS borrowers,
       coalesce(sum(loan_amount) FILTER (order_status = 81), 0)::DOUBLE * 0.00002712
           AS loan_converted,
       first_passed / applicants AS first_pass_rate,
       coalesce(final_passed / nullif(first_passed, 0), 0) AS final_pass_rate
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM loan_orders) a
GROUP BY grain, period_start, ROLLUP (a.terms)
