, day_facts AS (
    SELECT item_id, customer_id, city_id, quantity,
           CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS payment_amount
    FROM staged_inc
    WHERE business_date = DATE '2024-01-09' AND CAST(date_time AS DATE) = DATE '2024-01-09'
    QUALIFY row_number() OVER (PARTITION BY item_id, customer_id, city_id ORDER BY date_time DESC, uniq_id DESC) = 1
)
SELECT item_id, customer_id, city_id, count(*) OVER (PARTITION BY customer_id) AS pay_cnt, true AS is_new,
       count(*) OVER (PARTITION BY customer_id) = 2 AS is_returning, payment_amount < 0 AS is_refunded
FROM day_facts
