, l AS (SELECT coalesce(business_date, DATE '0001-01-01') AS load_date, * FROM staged_all),
first AS (SELECT item_id, min(load_date) AS load_date FROM l GROUP BY item_id)
SELECT DISTINCT l.item_id, l.item_name FROM l JOIN first USING (item_id, load_date)
