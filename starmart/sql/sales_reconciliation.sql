, lines AS (
    SELECT CAST(date_time AS DATE) AS order_date, coalesce(business_date, DATE '0001-01-01') AS load_date,
           business_date IS NULL OR CAST(date_time AS DATE) = business_date AS on_date, item_id, customer_id, city_id,
           date_time, uniq_id, coalesce(CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END, 0) AS amount
    FROM staged_all
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY on_date, order_date, item_id, customer_id, city_id
                                 ORDER BY load_date DESC, date_time DESC, uniq_id DESC) AS place
    FROM lines
)
SELECT order_date, count(*) AS received_lines, CAST(sum(amount) AS DECIMAL(20,2)) AS received_amount,
       count(*) FILTER (WHERE on_date AND place = 1) AS stored_lines,
       CAST(coalesce(sum(amount) FILTER (WHERE on_date AND place = 1), 0) AS DECIMAL(20,2)) AS stored_amount,
       count(*) FILTER (WHERE NOT on_date) AS off_date_lines,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT on_date), 0) AS DECIMAL(20,2)) AS off_date_amount,
       count(*) FILTER (WHERE on_date AND place > 1) AS overwritten_lines,
       CAST(coalesce(sum(amount) FILTER (WHERE on_date AND place > 1), 0) AS DECIMAL(20,2)) AS overwritten_amount
FROM placed GROUP BY order_date
