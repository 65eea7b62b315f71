-- Staged order lines (first line per file and uniq_id) and the facts the
-- history load plus the daily loads of 2024-01-01..2024-03-31 leave in f_sales.
WITH staged_history AS (
    SELECT report_id AS batch_id, CAST(NULL AS DATE) AS business_date, row_index, uniq_id, date_time,
           city_id, city_name, customer_id, first_name, last_name, item_id, item_name, quantity,
           payment_amount, 'shipped' AS status
    FROM user_order_log
    QUALIFY row_number() OVER (PARTITION BY report_id, uniq_id ORDER BY row_index) = 1
), staged_inc AS (
    SELECT increment_id AS batch_id, business_date, row_index, uniq_id, date_time,
           city_id, city_name, customer_id, first_name, last_name, item_id, item_name, quantity,
           payment_amount, status
    FROM user_order_log_inc
    QUALIFY row_number() OVER (PARTITION BY increment_id, uniq_id ORDER BY row_index) = 1
), staged_all AS (
    SELECT * FROM staged_history UNION ALL SELECT * FROM staged_inc
), load_lines AS (
    SELECT *, coalesce(business_date, DATE '0001-01-01') AS load_date,
           CAST(strftime(CAST(date_time AS DATE), '%Y%m%d') AS INTEGER) AS date_id,
           CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS signed_amount
    FROM staged_all
    WHERE business_date IS NULL
       OR (business_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
           AND CAST(date_time AS DATE) = business_date)
), load_facts AS (
    SELECT * FROM load_lines
    QUALIFY row_number() OVER (PARTITION BY load_date, date_id, item_id, customer_id, city_id
                               ORDER BY date_time DESC, uniq_id DESC) = 1
), f_sales AS (
    SELECT date_id, item_id, customer_id, city_id, quantity, signed_amount AS payment_amount,
           CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS fact_date
    FROM load_facts
    QUALIFY row_number() OVER (PARTITION BY date_id, item_id, customer_id, city_id ORDER BY load_date DESC) = 1
), staged_activity AS (
    SELECT * FROM user_activity_log
    QUALIFY row_number() OVER (PARTITION BY batch_id, uniq_id ORDER BY row_index) = 1
)
