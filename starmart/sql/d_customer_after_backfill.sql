, l AS (SELECT coalesce(business_date, DATE '0001-01-01') AS load_date, * FROM staged_all),
first AS (SELECT customer_id, min(load_date) AS load_date FROM l GROUP BY customer_id)
SELECT l.customer_id, l.first_name, l.last_name, max(l.city_id) AS city_id
FROM l JOIN first USING (customer_id, load_date) GROUP BY ALL
