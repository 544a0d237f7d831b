SELECT dt, year(dt)::INT AS year_no, month(dt)::INT AS month_no, day(dt)::INT AS day_of_month,
       dayofyear(dt)::INT AS day_of_year, isodow(dt)::INT AS weekday_no,
       dt - weekday_no + 1 AS week_start, week_start + 6 AS week_end,
       week_start || '_' || week_end AS week_label, yearweek(dt)::VARCHAR AS week_key,
       last_day(dt) AS month_end, (dt - INTERVAL 1 MONTH)::DATE AS prior_month_dt
FROM (
    SELECT unnest(generate_series((min(repayment_time) + INTERVAL 1 HOUR)::DATE,
                                  (max(repayment_time) + INTERVAL 1 HOUR)::DATE,
                                  INTERVAL 1 DAY))::DATE AS dt
    FROM loan_instalments
)
