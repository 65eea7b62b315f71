, day_facts AS (
    SELECT item_id, customer_id, city_id, quantity,
           CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS payment_amount,
           CAST(date_time AS DATE) AS fact_date
    FROM staged_inc
    WHERE business_date = DATE '2024-01-09' AND CAST(date_time AS DATE) = DATE '2024-01-09'
    QUALIFY row_number() OVER (PARTITION BY item_id, customer_id, city_id ORDER BY date_time DESC, uniq_id DESC) = 1
), c AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS pay_cnt, payment_amount * quantity AS pay FROM day_facts
)
SELECT CAST(count(DISTINCT customer_id) AS INTEGER) AS new_customers_count,
       CAST(count(DISTINCT customer_id) FILTER (WHERE pay_cnt = 2) AS INTEGER) AS returning_customers_count,
       CAST(count(DISTINCT customer_id) FILTER (WHERE payment_amount < 0) AS INTEGER) AS refunded_customer_count,
       strftime(min(date_trunc('week', fact_date)), '%d.%m.%Y') || ' - '
           || strftime(min(date_trunc('week', fact_date)) + INTERVAL 6 DAY, '%d.%m.%Y') AS period_name,
       CAST(min(weekofyear(fact_date)) AS BIGINT) AS period_id,
       CAST(item_id AS BIGINT) AS item_id,
       CAST(round(sum(pay)) AS BIGINT) AS new_customers_revenue,
       CAST(round(sum(pay) FILTER (WHERE pay_cnt = 2)) AS BIGINT) AS returning_customers_revenue,
       CAST(count(DISTINCT customer_id) FILTER (WHERE payment_amount < 0) AS INTEGER) AS customers_refunded
FROM c GROUP BY item_id
