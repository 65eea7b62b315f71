, lists AS (
    SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS k, min(price) AS list_min, max(price) AS list_max
    FROM price_log WHERE price IS NOT NULL GROUP BY 1
), matched AS (
    SELECT item_id, min(list_min) AS list_min, max(list_max) AS list_max
    FROM (SELECT DISTINCT item_id, lower(regexp_replace(item_name, '^\s+|\s+$', '', 'g')) AS k FROM staged_history)
    JOIN lists USING (k) GROUP BY item_id
), paid AS (
    SELECT item_id,
           CAST(sum(payment_amount) FILTER (WHERE payment_amount IS NOT NULL AND quantity > 0) AS DOUBLE)
             / sum(quantity) FILTER (WHERE payment_amount IS NOT NULL AND quantity > 0) AS avg_unit_paid,
           count(*) FILTER (WHERE payment_amount IS NOT NULL AND quantity > 0) AS lines
    FROM staged_history GROUP BY item_id
)
SELECT item_id, list_min, list_max, avg_unit_paid, lines FROM matched JOIN paid USING (item_id)
