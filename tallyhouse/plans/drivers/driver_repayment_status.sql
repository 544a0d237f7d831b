WITH d AS (
    SELECT driver_id, dt, coalesce(balance, 0) AS balance, coalesce(plan_amount, 0) AS instalment,
           coalesce(plan_count, 0) AS planned, coalesce(plan_paid, 0) AS taken
    FROM {{driver_days}}
)
SELECT driver_id, dt,
       (instalment * planned)::DECIMAL(20, 2) AS total_due,
       greatest(instalment * taken + if(balance < 0, balance, 0), 0)::DECIMAL(20, 2) AS repaid,
       if(balance < 0 AND instalment <> 0, (total_due - repaid)::DOUBLE / instalment, 0)
           AS unpaid_instalments,
       (SELECT count(*) FROM d p
        WHERE p.driver_id = d.driver_id AND p.dt BETWEEN d.dt - 15 AND d.dt
          AND NOT EXISTS (SELECT 1 FROM d q WHERE q.driver_id = d.driver_id AND q.balance >= 0
                                              AND q.dt BETWEEN p.dt AND d.dt))::INT AS arrears_days
FROM d
