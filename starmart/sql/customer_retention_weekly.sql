, firsts AS (SELECT customer_id, min(fact_date) AS first_date FROM f_sales GROUP BY customer_id),
wk AS (
    SELECT f.*, f.fact_date = firsts.first_date AS is_first, payment_amount * quantity AS pay
    FROM f_sales f JOIN firsts USING (customer_id)
    WHERE fact_date BETWEEN DATE '2024-01-08' AND DATE '2024-01-14'
), wc AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS week_cnt FROM wk)
SELECT CAST(count(DISTINCT customer_id) FILTER (WHERE is_first) AS INTEGER) AS new_customers_count,
       CAST(count(DISTINCT customer_id) FILTER (WHERE week_cnt >= 2) AS INTEGER) AS returning_customers_count,
       CAST(count(DISTINCT customer_id) FILTER (WHERE payment_amount < 0) AS INTEGER) AS refunded_customer_count,
       '08.01.2024 - 14.01.2024' AS period_name, CAST(2 AS BIGINT) AS period_id, CAST(item_id AS BIGINT) AS item_id,
       CAST(round(sum(pay) FILTER (WHERE is_first)) AS BIGINT) AS new_customers_revenue,
       CAST(round(sum(pay) FILTER (WHERE week_cnt >= 2)) AS BIGINT) AS returning_customers_revenue,
       CAST(count(DISTINCT customer_id) FILTER (WHERE payment_amount < 0) AS INTEGER) AS customers_refunded
FROM wc GROUP BY item_id
