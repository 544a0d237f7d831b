SELECT order_id, nullif(store_name, '') AS store_name, nullif(full_name, '') AS borrower_name,
       CASE product_category WHEN 1 THEN 'phone' WHEN 2 THEN 'car' WHEN 3 THEN 'motorbike'
                             WHEN 4 THEN 'appliance' WHEN 5 THEN 'computer' END AS category,
       CASE order_status WHEN 10 THEN 'first waiting' WHEN 11 THEN 'first passed'
                         WHEN 12 THEN 'first failed' WHEN 13 THEN 'first returned'
                         WHEN 30 THEN 'final waiting' WHEN 32 THEN 'final failed'
                         ELSE if(order_status BETWEEN 31 AND 98, 'final passed', 'abnormal')
       END AS review_result,
       strftime(pay_time + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:00') AS paid_minute,
       EXISTS (SELECT 1 FROM wallet_records
               WHERE record_type = 'card_topup' AND originator_id = l.user_id) AS has_card
FROM loan_orders l LEFT JOIN {{current_users}} u ON u.user_id = l.user_id
