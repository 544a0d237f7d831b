WITH entries AS (
    SELECT driver_id, dt, if(pay_mode IN (2, 3), 'online', 'cash') AS kind, driver_price AS amount
    FROM {{current_orders}} WHERE status = 5
    UNION ALL
    SELECT driver_id, dt, 'tip', tip FROM {{current_orders}} WHERE status = 5
    UNION ALL
    SELECT (j ->> 'driver_id')::BIGINT, dt,
           CASE WHEN reason IN (4, 5, 7) THEN 'subsidy' WHEN reason = 14 THEN 'fine'
                WHEN reason = 1 THEN 'back' WHEN reason = 6 THEN 'phone'
                WHEN reason IN (2, 8, 9, 10, 15, 16, 17, 18) THEN 'sundry' ELSE 'other' END,
           (j ->> 'amount')::DECIMAL(20, 2)
    FROM (SELECT DISTINCT *, (j ->> 'amount_reason')::BIGINT AS reason FROM {{valid_messages}}
          WHERE event_name = 'driver_adjustment')
    WHERE (j ->> 'driver_id') IS NOT NULL AND (j ->> 'amount') IS NOT NULL
)
SELECT driver_id, dt,
       coalesce(sum(amount) FILTER (kind = 'online'), 0)::DECIMAL(20, 2) AS online_income,
       coalesce(sum(amount) FILTER (kind = 'cash'), 0)::DECIMAL(20, 2) AS cash_income,
       coalesce(sum(amount) FILTER (kind = 'tip'), 0)::DECIMAL(20, 2) AS tips,
       coalesce(sum(amount) FILTER (kind = 'subsidy'), 0)::DECIMAL(20, 2) AS subsidy,
       coalesce(sum(amount) FILTER (kind = 'fine'), 0)::DECIMAL(20, 2) AS complaint_fines,
       coalesce(sum(amount) FILTER (kind = 'back'), 0)::DECIMAL(20, 2) AS back_charges,
       coalesce(sum(amount) FILTER (kind = 'phone'), 0)::DECIMAL(20, 2) AS phone_repayment,
       coalesce(sum(amount) FILTER (kind = 'sundry'), 0)::DECIMAL(20, 2) AS sundry,
       coalesce(sum(amount) FILTER (kind = 'other'), 0)::DECIMAL(20, 2) AS unclassified,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS net_amount
FROM entries
GROUP BY driver_id, dt
