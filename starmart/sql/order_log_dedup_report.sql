, all_lines AS (
    SELECT report_id AS batch_id, uniq_id, row_index,
           md5(concat_ws('|', coalesce(CAST(date_time AS VARCHAR), '<null>'), coalesce(CAST(city_id AS VARCHAR), '<null>'),
               coalesce(city_name, '<null>'), coalesce(CAST(customer_id AS VARCHAR), '<null>'), coalesce(first_name, '<null>'),
               coalesce(last_name, '<null>'), coalesce(CAST(item_id AS VARCHAR), '<null>'), coalesce(item_name, '<null>'),
               coalesce(CAST(quantity AS VARCHAR), '<null>'), coalesce(CAST(payment_amount AS VARCHAR), '<null>'))) AS h
    FROM user_order_log
    UNION ALL
    SELECT increment_id, uniq_id, row_index,
           md5(concat_ws('|', coalesce(CAST(business_date AS VARCHAR), '<null>'), coalesce(CAST(date_time AS VARCHAR), '<null>'), coalesce(CAST(city_id AS VARCHAR), '<null>'),
               coalesce(city_name, '<null>'), coalesce(CAST(customer_id AS VARCHAR), '<null>'), coalesce(first_name, '<null>'),
               coalesce(last_name, '<null>'), coalesce(CAST(item_id AS VARCHAR), '<null>'), coalesce(item_name, '<null>'),
               coalesce(CAST(quantity AS VARCHAR), '<null>'), coalesce(CAST(payment_amount AS VARCHAR), '<null>'),
               coalesce(status, '<null>')))
    FROM user_order_log_inc
)
SELECT batch_id, uniq_id, count(*) AS copies, min(row_index) AS kept_row_index, count(DISTINCT h) > 1 AS differing
FROM all_lines GROUP BY batch_id, uniq_id HAVING count(*) > 1
