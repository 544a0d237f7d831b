WITH copies AS (
    SELECT 'ride_order_log' AS table_name, count(*) AS n
    FROM ride_order_log GROUP BY id, __file, __pos
    UNION ALL SELECT 'driver_snapshots', count(*) FROM driver_snapshots GROUP BY driver_id, dt
    UNION ALL SELECT 'wallet_records', count(*) FROM wallet_records GROUP BY order_no, update_time
    UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders GROUP BY order_id
    UNION ALL SELECT 'loan_instalments', count(*)
              FROM loan_instalments GROUP BY order_id, current_period
    UNION ALL SELECT unnest(['ride_order_log', 'driver_snapshots', 'wallet_records', 'shop_orders',
                             'loan_instalments']), 0
)
SELECT table_name, sum(n)::BIGINT AS total_rows, count(*) FILTER (n > 0) AS distinct_keys,
       count(*) FILTER (n > 1) AS duplicate_keys, total_rows - distinct_keys AS surplus_rows,
       max(n) AS largest_group, duplicate_keys = 0 AS passed, duplicate_keys <= 1 AS passed_lenient
FROM copies
GROUP BY table_name
