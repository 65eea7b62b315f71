SELECT * FROM user_order_log_inc
WHERE increment_id = (SELECT min(increment_id) FROM user_order_log_inc WHERE business_date = DATE '2024-01-09')
