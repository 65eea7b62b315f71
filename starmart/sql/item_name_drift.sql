, l AS (SELECT coalesce(business_date, DATE '0001-01-01') AS load_date, * FROM staged_all),
first AS (SELECT item_id, min(load_date) AS first_load FROM l GROUP BY item_id),
dim AS (SELECT DISTINCT l.item_id, l.item_name AS dim_name FROM l JOIN first f ON l.item_id = f.item_id AND l.load_date = f.first_load)
SELECT l.item_id, dim.dim_name, l.item_name AS other_name, min(l.business_date) AS first_seen, count(*) AS lines
FROM l JOIN first f ON l.item_id = f.item_id AND l.load_date > f.first_load
JOIN dim ON dim.item_id = l.item_id
WHERE l.item_name IS DISTINCT FROM dim.dim_name
GROUP BY ALL
