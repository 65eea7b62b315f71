SELECT customer_id, count(*) AS facts, CAST(sum(payment_amount) AS DECIMAL(20, 2)) AS net_amount,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(payment_amount) AS DOUBLE) / (SELECT CAST(sum(payment_amount) AS DOUBLE) FROM f_sales) AS amount_share
FROM f_sales GROUP BY customer_id
