, l AS (SELECT coalesce(business_date, DATE '0001-01-01') AS load_date, * FROM staged_all
        WHERE business_date IS NULL OR business_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'),
first AS (SELECT city_id, min(load_date) AS load_date FROM l GROUP BY city_id),
d_city AS (SELECT l.city_id, min(l.city_name) AS city_name FROM l JOIN first USING (city_id, load_date) GROUP BY l.city_id)
SELECT fact_date AS order_date, f.city_id, d_city.city_name, count(*) AS facts,
       CAST(sum(payment_amount) AS DECIMAL(20, 2)) AS net_amount, count(DISTINCT customer_id) AS customers
FROM f_sales f LEFT JOIN d_city USING (city_id) GROUP BY ALL
