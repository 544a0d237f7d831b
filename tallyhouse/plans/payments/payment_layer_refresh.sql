SELECT *, order_status = 'SUCCESS' AS is_success FROM {{current_transactions}}
