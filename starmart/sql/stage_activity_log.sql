SELECT batch_id, uniq_id, action_id, customer_id, date_time, quantity FROM staged_activity
