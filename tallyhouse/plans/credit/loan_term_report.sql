WITH a AS (
    SELECT (create_time + INTERVAL 1 HOUR)::DATE AS dt, if(order_status = 81, terms, NULL) AS term,
           coalesce(loan_amount, 0) AS lent,
           if(order_status = 81, date_sub('second', create_time, loan_time), NULL) AS waited
    FROM loan_orders
)
SELECT dt, row_number() OVER (ORDER BY dt DESC)::INT AS line_no, count(*) AS applications,
       count(*) FILTER (term = 3) AS loans_3, count(*) FILTER (term = 4) AS loans_4,
       count(*) FILTER (term = 6) AS loans_6, count(*) FILTER (term = 8) AS loans_8,
       format('{:,.2f}', sum(if(term = 3, lent, 0)) / 100) AS amount_3,
       format('{:,.2f}', sum(if(term = 4, lent, 0)) / 100) AS amount_4,
       format('{:,.2f}', sum(if(term = 6, lent, 0)) / 100) AS amount_6,
       format('{:,.2f}', sum(if(term = 8, lent, 0)) / 100) AS amount_8,
       printf('%.2f%%', floor(count(term) * 10000 / count(*) + 0.5) / 100) AS loan_rate,
       CASE WHEN max(waited) >= 3600 THEN printf(
                '%dh:%dm:%02ds', max(waited) // 3600, max(waited) // 60 % 60, max(waited) % 60)
            WHEN max(waited) >= 60 THEN printf('%dm:%02ds', max(waited) // 60, max(waited) % 60)
            WHEN max(waited) > 0 THEN max(waited) || 's'
            ELSE '' END AS longest_wait
FROM a
GROUP BY dt
QUALIFY line_no <= 14
