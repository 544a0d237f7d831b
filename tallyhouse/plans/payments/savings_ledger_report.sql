WITH entries AS (
    SELECT t.dt + (hour(create_time + INTERVAL 1 HOUR) >= 19)::INT AS dt,
           unnest([user_role, 'ALL']) AS user_role, user_id, savings_type, amount
    FROM {{current_transactions}} t JOIN {{current_users}} ON user_id = originator_id
    WHERE record_type = 'savings' AND order_status = 'SUCCESS'
      AND savings_type IN ('1001', '1002', '1003')
)
SELECT dt, user_role,
       sum(if(savings_type = '1001', amount, 0))::BIGINT AS subscribe_amount,
       count(*) FILTER (savings_type = '1001') AS subscribe_count,
       sum(if(savings_type = '1002', amount, 0))::BIGINT AS redeem_amount,
       count(*) FILTER (savings_type = '1002') AS redeem_count,
       sum(if(savings_type = '1003', amount, 0))::BIGINT AS revenue_amount,
       count(DISTINCT user_id) AS savers,
       (SELECT sum(if(p.savings_type = '1002', -p.amount, p.amount)) FROM entries p
        WHERE p.user_role = e.user_role AND p.dt <= e.dt)::BIGINT AS balance
FROM entries e
GROUP BY dt, user_role
