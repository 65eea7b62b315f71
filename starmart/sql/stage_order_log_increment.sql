SELECT batch_id AS increment_id, uniq_id, date_time, city_id, city_name, customer_id, first_name, last_name,
       item_id, item_name, quantity, payment_amount, status
FROM staged_inc WHERE business_date = DATE '2024-01-09'
