, firsts AS (SELECT customer_id, min(fact_date) AS first_date FROM f_sales GROUP BY customer_id)
SELECT customer_id, first_date, CAST(date_trunc('week', first_date) AS DATE) AS first_week_start,
       count(*) AS facts_on_first_date
FROM f_sales JOIN firsts USING (customer_id) WHERE fact_date = first_date GROUP BY ALL
