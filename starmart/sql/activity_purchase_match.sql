, a AS (
    SELECT customer_id, CAST(date_time AS DATE) AS activity_date, count(*) FILTER (WHERE action_id = 3) AS purchase_actions
    FROM staged_activity WHERE customer_id IS NOT NULL AND date_time IS NOT NULL GROUP BY ALL
), o AS (
    SELECT CAST(customer_id AS BIGINT) AS customer_id, CAST(date_time AS DATE) AS activity_date, count(*) AS order_lines
    FROM staged_all WHERE customer_id IS NOT NULL AND date_time IS NOT NULL GROUP BY ALL
)
SELECT coalesce(a.customer_id, o.customer_id) AS customer_id, coalesce(a.activity_date, o.activity_date) AS activity_date,
       coalesce(purchase_actions, 0) AS purchase_actions, coalesce(order_lines, 0) AS order_lines
FROM a FULL OUTER JOIN o ON a.customer_id = o.customer_id AND a.activity_date = o.activity_date
