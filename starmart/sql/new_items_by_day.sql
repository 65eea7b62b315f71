, firsts AS (
    SELECT item_id, min(coalesce(business_date, DATE '0001-01-01')) AS first_load,
           bool_or(business_date IS NULL) AS in_history
    FROM staged_all GROUP BY item_id
)
SELECT first_load AS business_date, item_id FROM firsts WHERE NOT in_history
