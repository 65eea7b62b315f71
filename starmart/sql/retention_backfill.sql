, c AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, fact_date) AS pay_cnt, payment_amount * quantity AS pay
    FROM f_sales WHERE isodow(fact_date) = 2 AND fact_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
)
SELECT CAST(count(DISTINCT customer_id) AS INTEGER) AS new_customers_count,
       CAST(count(DISTINCT customer_id) FILTER (WHERE pay_cnt = 2) AS INTEGER) AS returning_customers_count,
       CAST(count(DISTINCT customer_id) FILTER (WHERE payment_amount < 0) AS INTEGER) AS refunded_customer_count,
       strftime(date_trunc('week', fact_date), '%d.%m.%Y') || ' - '
           || strftime(date_trunc('week', fact_date) + INTERVAL 6 DAY, '%d.%m.%Y') AS period_name,
       CAST(weekofyear(fact_date) AS BIGINT) AS period_id,
       CAST(item_id AS BIGINT) AS item_id,
       CAST(round(sum(pay)) AS BIGINT) AS new_customers_revenue,
       CAST(round(sum(pay) FILTER (WHERE pay_cnt = 2)) AS BIGINT) AS returning_customers_revenue,
       CAST(count(DISTINCT customer_id) FILTER (WHERE payment_amount < 0) AS INTEGER) AS customers_refunded
FROM c GROUP BY fact_date, item_id
