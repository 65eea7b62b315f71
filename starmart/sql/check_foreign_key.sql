, l AS (SELECT coalesce(business_date, DATE '0001-01-01') AS load_date, * FROM staged_all
        WHERE business_date IS NULL OR business_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'),
span AS (SELECT min(CAST(date_time AS DATE)) AS lo, max(CAST(date_time AS DATE)) AS hi FROM staged_all)
SELECT date_id, item_id, customer_id, city_id, 'item' AS parent FROM f_sales
WHERE item_id NOT IN (SELECT item_id FROM l WHERE item_id IS NOT NULL)
UNION ALL
SELECT date_id, item_id, customer_id, city_id, 'customer' FROM f_sales
WHERE customer_id NOT IN (SELECT customer_id FROM l WHERE customer_id IS NOT NULL)
UNION ALL
SELECT date_id, item_id, customer_id, city_id, 'date' FROM f_sales, span WHERE fact_date NOT BETWEEN lo AND hi
