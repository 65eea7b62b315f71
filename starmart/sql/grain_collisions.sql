, lines AS (
    SELECT business_date AS batch_date, CAST(strftime(CAST(date_time AS DATE), '%Y%m%d') AS INTEGER) AS date_id,
           item_id, customer_id, city_id, date_time, uniq_id
    FROM staged_all WHERE business_date IS NULL OR CAST(date_time AS DATE) = business_date
)
SELECT batch_date, date_id, item_id, customer_id, city_id, count(*) AS lines,
       max_by(uniq_id, date_time::VARCHAR || '|' || uniq_id) AS kept_uniq_id
FROM lines GROUP BY ALL HAVING count(*) > 1
