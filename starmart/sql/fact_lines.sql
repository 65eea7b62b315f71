SELECT batch_id AS increment_id, uniq_id,
       CAST(strftime(CAST(date_time AS DATE), '%Y%m%d') AS INTEGER) AS date_id,
       CAST(date_time AS DATE) = business_date AS on_business_date,
       CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS signed_amount,
       (CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END) * quantity AS line_revenue
FROM staged_inc
