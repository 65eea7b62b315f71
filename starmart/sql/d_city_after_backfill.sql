, l AS (SELECT coalesce(business_date, DATE '0001-01-01') AS load_date, * FROM staged_all),
first AS (SELECT city_id, min(load_date) AS load_date FROM l GROUP BY city_id)
SELECT DISTINCT l.city_id, l.city_name FROM l JOIN first USING (city_id, load_date)
