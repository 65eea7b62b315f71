SELECT customer_id, CAST(date_trunc('week', fact_date) AS DATE) AS week_start, count(*) AS facts,
       count(DISTINCT item_id) AS items
FROM f_sales GROUP BY ALL
