, b AS (SELECT coalesce(strftime(business_date, '%Y-%m-%d'), 'history') AS batch, * FROM staged_all)
SELECT batch, 'item' AS entity, item_id AS key_id, count(DISTINCT coalesce(item_name, chr(0))) AS names
FROM b GROUP BY batch, item_id HAVING names > 1
UNION ALL
SELECT batch, 'city', city_id, count(DISTINCT coalesce(city_name, chr(0))) FROM b GROUP BY batch, city_id
HAVING count(DISTINCT coalesce(city_name, chr(0))) > 1
UNION ALL
SELECT batch, 'customer', customer_id, count(DISTINCT (first_name, last_name)) FROM b GROUP BY batch, customer_id
HAVING count(DISTINCT (first_name, last_name)) > 1
