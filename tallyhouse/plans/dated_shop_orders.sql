SELECT *, epoch_ms((create_time + 3600) * 1000)::DATE AS dt FROM shop_orders
