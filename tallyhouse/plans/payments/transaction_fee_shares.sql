SELECT order_no, record_type, amount,
       CASE WHEN order_status <> 'SUCCESS' THEN 0
            WHEN record_type = 'pos' THEN least(round(amount * 0.0035, 2), 100000)
            ELSE round(amount * CASE provider WHEN 'airtime_a' THEN 0.03 WHEN 'airtime_b' THEN 0.035
                                              WHEN 'power_a' THEN 0.0125 WHEN 'tv_a' THEN 0.015
                                              ELSE 0 END, 2)
       END::DECIMAL(20, 2) AS provider_share,
       if(order_status = 'SUCCESS' AND record_type = 'pos',
          least(round(amount * 0.005, 2), 100000), 0)::DECIMAL(20, 2) AS network_cost
FROM {{current_transactions}}
WHERE record_type IN ('pos', 'bill')
