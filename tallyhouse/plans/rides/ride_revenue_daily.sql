WITH o AS (
    SELECT *,
           status = 5 AND pay_status = 1 AND pay_mode IN (2, 3) AND serv_type IN (1, 2, 3, 4)
               AS online,
           coalesce(list_sum([price, tip, surcharge, insurance_price]), 0) AS gross
    FROM {{current_orders}} WHERE serv_type <> 99
)
SELECT dt, city_id, serv_type,
       (coalesce(sum(gross) FILTER (online), 0) + coalesce(sum(cancel_penalty), 0))::DECIMAL(20, 2)
           AS gmv,
       coalesce(sum(gross - coalesce(pay_amount, 0)) FILTER (online), 0)::DECIMAL(20, 2) AS subsidy,
       coalesce(sum(list_sum([pay_amount, coupon_amount, -driver_price]))
                FILTER (status = 5 AND serv_type IN (1, 2, 3, 4)), 0)::DECIMAL(20, 2) AS commission,
       count(*) FILTER (status = 5) AS paid_orders,
       count(DISTINCT nullif(driver_id, 0)) FILTER (status = 5) AS paid_drivers,
       coalesce(sum(price) FILTER (status = 5), 0)::DECIMAL(20, 2) AS paid_price
FROM o
GROUP BY ALL
