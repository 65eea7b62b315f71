SELECT 'user_order_log' AS feed, report_id AS batch_id, count(*) AS rows_read,
       count(DISTINCT uniq_id) + max(CASE WHEN uniq_id IS NULL THEN 1 ELSE 0 END) AS rows_staged
FROM user_order_log GROUP BY report_id
UNION ALL
SELECT 'user_order_log', increment_id, count(*),
       count(DISTINCT uniq_id) + max(CASE WHEN uniq_id IS NULL THEN 1 ELSE 0 END)
FROM user_order_log_inc GROUP BY increment_id
UNION ALL
SELECT 'user_activity_log', batch_id, count(*),
       count(DISTINCT uniq_id) + max(CASE WHEN uniq_id IS NULL THEN 1 ELSE 0 END)
FROM user_activity_log GROUP BY batch_id
UNION ALL
SELECT 'customer_research', batch_id, count(*), count(*) FROM customer_research GROUP BY batch_id
UNION ALL
SELECT 'price_log', report_id, count(*), count(*) FROM price_log GROUP BY report_id
