SELECT item_id, CAST(date_trunc('week', fact_date) AS DATE) AS week_start,
       CAST(sum(payment_amount) AS DECIMAL(20, 2)) AS net_amount, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT customer_id) AS customers, count(*) FILTER (WHERE payment_amount < 0) AS refund_facts
FROM f_sales GROUP BY ALL
