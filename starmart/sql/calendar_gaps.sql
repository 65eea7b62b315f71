SELECT batch_id, uniq_id, CAST(date_time AS DATE) AS order_date FROM staged_all
WHERE CAST(date_time AS DATE) NOT BETWEEN DATE '2023-01-01' AND DATE '2024-03-31'
